"""Credential detection, including multi-part credentials recognisable only by the proximity of their parts.

Strong patterns are reported wherever they match. Others are weak: a user name, a random-looking string or
a server address is harmless alone. An interval join links the matches within a paragraph, and a weak
match is reported only near a complementary one. Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.llm.columns import let
from debtlens.llm.gather import store

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A detection rule for one kind of credential part. Matches of ``pattern`` that fail the ``check`` regex are dropped.

    Every match must contain one of the literal ``cues``, which act as a cheap prefilter for the pattern.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    weak: bool = False
    cues: tuple[str, ...] = ("",)


_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9.-]+(?::[0-9]+)?"
_SECRET_ASSIGNMENT_PATTERN = (
    rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
)
_ACCOUNT_NAMES = "client_?id|app_?id|account_?(?:sid|name)|user_?(?:name|id)?|login"
_PASSWORD_NAMES = "pass(?:word|wd|phrase)?|pwd"
_SERVICE_SCHEMES = (
    r"postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|smtps?|ldaps?"
)
_SERVICE_PATTERN = rf"(?:{_SERVICE_SCHEMES})://|https?://(?=(?:api|auth|s3)[.-])|(?:host|server|endpoint){_ASSIGNMENT_PATTERN}(?:[a-z]+://)?"
_ACCOUNT_PATTERN = (
    rf"(?i)(?<![a-z])(?:{_ACCOUNT_NAMES}){_ASSIGNMENT_PATTERN}[a-z0-9@_.+-]{{3,}}"
)
_PASSPHRASE_PATTERN = (
    rf"""(?i)(?<![a-z])(?:{_PASSWORD_NAMES}){_ASSIGNMENT_PATTERN}[^\s"',;]{{3,}}"""
)
_ENDPOINT_PATTERN = (
    rf"(?i)(?<![a-z])(?:{_SERVICE_PATTERN})(?:[^\s/@]{{1,200}}@)?{_HOST_PATTERN}"
)

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _SECRET_ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]+",
        "^" + _SECRET_ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]{6}",
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
    Detector(
        "account", IDENTIFIER, _ACCOUNT_PATTERN, weak=True, cues=_ASSIGNMENT_OPERATORS
    ),
    Detector(
        "passphrase", SECRET, _PASSPHRASE_PATTERN, weak=True, cues=_ASSIGNMENT_OPERATORS
    ),
    Detector(
        "opaque",
        SECRET,
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        "^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
        weak=True,
    ),
    Detector(
        "endpoint", ENDPOINT, _ENDPOINT_PATTERN, weak=True, cues=_ASSIGNMENT_OPERATORS
    ),
)

# A blank line ends a scope (paragraph).
_SCOPE_BREAK_PATTERN = r"\n[\x20\t\r]*\n"


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_distance: int = 200
) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, sorted by start offset and then by ``detectors`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``linked`` flag.
    Matches of one kind are leftmost and don't overlap. A secret is linked to a non-overlapping identifier
    or endpoint in the same paragraph that is at most ``max_distance`` characters away.

    Texts are scanned without truncation, and a null or empty text has no spans. Rows with duplicate or
    null ids each get the spans of their own text.
    """
    span = F.struct("start", "rank", "kind", "end", "linked")
    spans_by_row = (
        _find_reportable_spans(docs, detectors, max_distance)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    fields = ("kind", "start", "end", "linked")
    spans = F.transform(
        "spans", lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    joined = docs.select(_row_key()).join(spans_by_row, "row", "left")
    return joined.select("row.doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = 200,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of overlapping or adjacent spans with one ``placeholder``. Other data and null texts are preserved."""
    window = Window.partitionBy("row").orderBy("first_byte", "end_byte")
    prev_max_end = F.max("end_byte").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_reportable_spans(docs, detectors, max_distance).withColumn(
        "reached", prev_max_end
    )
    is_run_start = F.col("reached").isNull() | (F.col("first_byte") > F.col("reached"))
    gaps = F.sort_array(
        F.collect_list(
            F.when(is_run_start, F.array(F.zeroifnull("reached"), "first_byte"))
        )
    )
    gaps_by_row = spans.groupBy("row").agg(
        gaps.alias("gaps"), F.max("end_byte").alias("tail")
    )

    # Slice by byte offset to avoid scanning the preceding characters.
    def redact_spans(text_bytes: Column) -> Column:
        retained_ranges = F.array_append("gaps", F.array("tail", F.length(text_bytes)))
        segments = F.transform(
            retained_ranges,
            lambda gap: F.substring(text_bytes, gap[0] + 1, gap[1] - gap[0]).cast(
                "string"
            ),
        )
        return F.array_join(segments, placeholder)

    joined = docs.select(_row_key(), F.struct("*").alias("doc")).join(
        store(gaps_by_row), "row", "left"
    )
    text = F.col("doc.text")
    redacted = F.when(F.isnull("gaps"), text).otherwise(
        let(text.cast("binary"), redact_spans)
    )
    return joined.select(F.col("doc").withField("text", redacted).alias("doc")).select(
        "doc.*"
    )


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("row")


def _parts(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each match with its offsets and scope, computed as running sums over matches and the gaps between them."""
    text = F.col("text")

    def extract_matches(rank: int, detector: Detector) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            return F.struct(
                F.lit(rank).alias("rank"),
                match.rlike(detector.check).alias("passed"),
                F.length(match).alias("chars"),
                F.octet_length(match).alias("bytes"),
                F.length(gap).alias("gap_chars"),
                F.octet_length(gap).alias("gap_bytes"),
                F.regexp_count(gap, F.lit(_SCOPE_BREAK_PATTERN)).alias("breaks"),
            )

        def zip_with_gaps(matches: Column) -> Column:
            gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
            return F.when(
                F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
            ).otherwise(F.array())

        match_structs = let(
            F.regexp_extract_all(text, F.lit(detector.pattern), 0), zip_with_gaps
        )
        return F.when(
            reduce(or_, map(text.contains, detector.cues)), match_structs
        ).otherwise(F.array())

    all_matches = F.concat(
        *(extract_matches(rank, detector) for rank, detector in enumerate(detectors))
    )
    # posexplode_outer keeps Spark from evaluating the regexes a second time in an inferred filter.
    exploded = docs.select(
        _row_key(), F.posexplode_outer(all_matches).alias("index", "match")
    ).dropna(subset="index")
    window = Window.partitionBy("row", "rank").orderBy("index")
    end, end_byte = (
        F.sum(F.col(unit) + F.col(f"gap_{unit}")).over(window)
        for unit in ("chars", "bytes")
    )
    offsets = {
        "start": end - F.col("chars"),
        "end": end,
        "first_byte": end_byte - F.col("bytes"),
        "end_byte": end_byte,
    }
    deduplicated = exploded.select("row", "index", "match.*").distinct()
    valid_matches = deduplicated.withColumns(
        offsets | {"scope": F.sum("breaks").over(window)}
    ).filter("passed")
    return valid_matches.select("row", "scope", "rank", *offsets)


def _find_reportable_spans(
    docs: DataFrame, detectors: Sequence[Detector], max_distance: int
) -> DataFrame:
    def lookup_by_rank(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), "rank")

    matches = store(_parts(docs, detectors)).withColumns(
        {
            "kind": lookup_by_rank([detector.kind for detector in detectors]),
            "weak": lookup_by_rank([detector.weak for detector in detectors]),
            "is_secret": lookup_by_rank(
                [detector.role == SECRET for detector in detectors]
            ),
        }
    )

    # Bucket matches by offset so only nearby ones are compared, avoiding an all-pairs join on texts with many matches.
    def explode_buckets(margin: int) -> Column:
        first, last = (
            F.floor(bound / max(max_distance, 1))
            for bound in (F.col("start") - margin, F.col("end") + margin)
        )
        return F.explode(F.sequence(first, last)).alias("cell")

    left = matches.select(
        "row", "scope", explode_buckets(0), "is_secret", "rank", "start", "end"
    )
    right = matches.select(
        "row",
        "scope",
        explode_buckets(max_distance),
        ~F.col("is_secret"),
        "start",
        "end",
    )
    join_keys = ["row", "scope", "cell", "is_secret"]
    pairs = left.join(right.toDF(*join_keys, "other_start", "other_end"), join_keys)
    distance = F.greatest(
        F.col("other_start") - F.col("end"), F.col("start") - F.col("other_end")
    )
    linked = pairs.filter(distance.between(0, max_distance)).select(
        "row", "rank", "start", F.lit(True).alias("linked")
    )
    flagged = matches.join(linked.distinct(), ["row", "rank", "start"], "left").fillna(
        {"linked": False}
    )
    return flagged.filter(F.col("linked") | ~F.col("weak"))
