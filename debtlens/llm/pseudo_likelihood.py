"""Masked pseudo-likelihood: every word is hidden in turn and predicted from both sides.

The model is factored as P(word | window) = P(class | window) * P(word | class, window), and a window
network gives both factors by a softmax each. The most frequent words are classes of their own; all
others are classed by their shape, which is their first byte and the punctuation that ends them.

The second softmax is over the slots of a class. Its most frequent words have a slot each. The others are
hashed to shared slots and divide them by their exact counts, so the probabilities of all the corpus's
words add up to one, while the weights that tasks exchange keep their size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.columns import select_texts
from debtlens.llm.gather import store, sum_partition_vectors
from debtlens.llm.lookup import KeyIndex, find_count_cutoff
from debtlens.llm.window_network import WindowNetwork, initialize_network
from debtlens.llm.words import (
    Words,
    expand_group_indices,
    find_runs,
    split_words,
    iter_text_chunks,
)

# A word's key is its hash with the shape in the lowest bits: 256 first bytes by four kinds of ending.
_N_WORD_SHAPES = 1024
_TRAILING_PUNCTUATION_GROUPS = (b".!?", b",;:", b"#$%&*+-/<=>@|~")

_BATCH_TOKENS = 1024

# A task adds up its word counts once it holds this many.
_MAX_PENDING_COUNTS = 1 << 21

_LOOKUP_SCHEMA = (
    "doc_id long, row_hash long, key long, times long, n_tokens long, settled double"
)


@dataclass(frozen=True)
class MaskedModelConfig:
    """The model's size and training schedule. The sizes bound what is collected and sent to tasks.

    ``counted_words`` only decides which counts travel with the tasks and which are joined. It changes no score.
    """

    radius: int = 2
    embedding_width: int = 16
    hidden_width: int = 32
    word_classes: int = 48
    shape_classes: int = 48
    embedded_words: int = 4096
    counted_words: int = 1 << 18
    epochs: int = 1
    merges_per_epoch: int = 3
    learning_rate: float = 0.5
    word_slots: int = 64
    shared_slots: int = 64


@dataclass(frozen=True)
class Vocabulary:
    """Input symbol, class, own slot or -1, and log count of every shape, and after them of every frequent word.

    A shape's count is that of a word seen once. ``log_slot_tokens`` has a row per class and a column per slot.
    """

    index: KeyIndex
    symbols: np.ndarray
    classes: np.ndarray
    own_slots: np.ndarray
    log_counts: np.ndarray
    log_slot_tokens: np.ndarray
    shared_slots: int
    class_shares: np.ndarray
    slot_shares: np.ndarray

    @property
    def edge_symbol(self) -> int:
        """What a window sees beyond the ends of a text."""
        return int(self.symbols.max()) + 1

    def entries(self, keys: np.ndarray) -> np.ndarray:
        ranks = self.index.find(keys)
        return np.where(
            ranks < 0,
            keys.view(np.int64) & (_N_WORD_SHAPES - 1),
            _N_WORD_SHAPES + ranks,
        )

    def targets(
        self, keys: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The class of every word, and its slot there."""
        return self.classes[entries], _assign_slots(
            keys.view(np.int64), self.own_slots[entries], self.shared_slots
        )


@dataclass(frozen=True)
class ModelHead:
    """The part of a model that travels with the tasks."""

    vocabulary: Vocabulary
    network: WindowNetwork
    radius: int

    def examples(self, words: Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every word, the symbols around it within its text, and its own vocabulary entry."""
        entries = self.vocabulary.entries(keys)
        at = np.arange(len(entries)) + self.radius * (
            expand_group_indices(words.counts)[0] + 1
        )
        padded = np.full(
            len(entries) + self.radius * len(words.bounds), self.vocabulary.edge_symbol
        )
        padded[at] = self.vocabulary.symbols[entries]
        sides = [shift for shift in range(-self.radius, self.radius + 1) if shift]
        return np.stack([padded.take(at + shift) for shift in sides], axis=1), entries

    def settle(self, words: Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every word's log-probability, and the positions of the rare words, which still lack their log count."""
        windows, entries = self.examples(words, keys)
        classes, slots = self.vocabulary.targets(keys, entries)
        scores = (
            self.vocabulary.log_counts[entries]
            - self.vocabulary.log_slot_tokens[classes, slots]
        )
        scores += self.network.log_probabilities(windows, classes, slots, _BATCH_TOKENS)
        return scores, np.flatnonzero(entries < _N_WORD_SHAPES)


@dataclass(frozen=True)
class MaskedModel:
    """``tail`` has the ``key`` and ``count`` of the words that the head lacks, and stays distributed.

    A word seen once needs no row there, since its log count is zero.
    """

    head: ModelHead
    tail: DataFrame

    def log_probabilities(self, words: Words) -> np.ndarray:
        """The log-probability of every word, given its neighbours. This runs a join, so tasks cannot call it."""
        keys = _word_keys(words)
        scores, rare = self.head.settle(words, keys)
        if len(rare):
            asked = self.tail.sparkSession.createDataFrame(
                pa.table({"at": rare, "key": keys[rare].view(np.int64)})
            )
            found = asked.join(self.tail, "key").toArrow()
            scores[found["at"].to_numpy()] += np.log(found["count"].to_numpy())
        return scores


def train_masked_model(
    docs: DataFrame, settings: MaskedModelConfig = MaskedModelConfig()
) -> MaskedModel:
    """Count all words of the corpus, then train on every one of them in each epoch.

    An epoch takes the documents in ``merges_per_epoch`` parts. For each part, every task runs
    stochastic gradient descent from the current weights, and the results are averaged by their token
    counts. The weights therefore depend a little on the partitioning. Null and empty texts teach
    nothing, repeated rows count each time, and an empty table gives an untrained model.
    """
    texts = select_texts(docs)
    vocabulary, tail = _count_vocabulary(texts.select("text"), settings)
    sizes = (
        vocabulary.edge_symbol + 1,
        2 * settings.radius,
        settings.embedding_width,
        settings.hidden_width,
    )
    head = ModelHead(
        vocabulary,
        initialize_network(*sizes, vocabulary.class_shares, vocabulary.slot_shares),
        settings.radius,
    )

    part = F.pmod(F.xxhash64("doc_id"), F.lit(settings.merges_per_epoch))
    merges = settings.epochs * settings.merges_per_epoch
    for merge in range(merges):
        learn = partial(
            _train_partition,
            head=head,
            rate=settings.learning_rate * (1 - merge / merges),
        )
        due = texts.filter(part == merge % settings.merges_per_epoch).select("text")
        sums = sum_partition_vectors(due, learn, 1 + len(head.network.flat()))
        if sums[0]:
            head = replace(head, network=head.network.with_flat(sums[1:] / sums[0]))
    return MaskedModel(head, tail)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` (in nats) and ``pseudo_perplexity`` of every row.

    Texts of any length are scored whole, and every word by its exact count. The counts of the frequent
    words, which would be the join's hot keys, travel with the tasks; all others are joined. A word that the
    model never saw counts as seen once. A null or empty text has no tokens, a likelihood of zero and a null
    perplexity. Rows with repeated or null ids are scored like any other.
    """
    texts = select_texts(docs).withColumn("row_hash", F.xxhash64("doc_id", "text"))
    joined = texts.mapInArrow(partial(_lookups, head=model.head), _LOOKUP_SCHEMA).join(
        model.tail, "key", "left"
    )

    # Rows are told apart by content, which a retried task repeats. Equal rows are summed together and parted again.
    total = F.sum(F.coalesce("settled", F.col("times") * F.log("count")))
    copies = F.count("settled")
    sums = joined.groupBy("doc_id", "row_hash").agg(
        F.max("n_tokens").alias("n_tokens"),
        (total / copies).alias("pseudo_log_likelihood"),
        copies.alias("copies"),
    )
    parted = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    scored = parted.select("doc_id", "n_tokens", "pseudo_log_likelihood")
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("pseudo_log_likelihood", "n_tokens"))
    )


def _word_keys(words: Words) -> np.ndarray:
    endings = np.zeros(256, np.uint64)
    for kind, marks in enumerate(_TRAILING_PUNCTUATION_GROUPS, 1):
        endings[list(marks)] = 256 * kind
    data = np.frombuffer(words.data, np.uint8)
    return (
        words.hashes() & ~np.uint64(_N_WORD_SHAPES - 1)
        | endings[data[words.ends - 1]]
        | data[words.starts]
    )


def _assign_slots(
    keys: np.ndarray, own_slots: np.ndarray, shared_slots: int
) -> np.ndarray:
    """Each word's own slot, or else the shared one that the hash above its shape chooses."""
    return np.where(own_slots < 0, keys // _N_WORD_SHAPES % shared_slots, own_slots)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("key", use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns(["key", "count"])
            .to_batches()
        )

    pending: list[pa.Table] = []
    for chunk in iter_text_chunks(batches):
        keys = np.sort(_word_keys(split_words(chunk["text"])).view(np.int64))
        starts, ends = find_runs(keys)
        pending.append(pa.table({"key": keys[starts], "count": ends - starts}))
        if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
            yield from summed(pending)
            pending = []
    if pending:
        yield from summed(pending)


def _split_counts(
    counts: DataFrame, settings: MaskedModelConfig
) -> tuple[pa.Table, DataFrame]:
    """The most frequent words in order, among them all that the network knows by name; and the other words."""
    frequent = counts.filter(
        F.col("count") > find_count_cutoff(counts, settings.counted_words)
    ).toArrow()
    named = max(settings.word_classes, settings.embedded_words)
    if len(frequent) < named:
        frequent = counts.orderBy(F.desc("count"), "key").limit(named).toArrow()
    if not len(frequent):
        return frequent, counts
    frequent = frequent.sort_by([("count", "descending"), ("key", "ascending")])
    key = frequent["key"][-1].as_py()
    count = frequent["count"][-1].as_py()
    return frequent, counts.filter(
        (F.col("count") < count) | (F.col("count") == count) & (F.col("key") > key)
    )


def _count_vocabulary(
    texts: DataFrame, settings: MaskedModelConfig
) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary with the frequent words' counts, and the counts of all other words that were seen again."""
    partial_counts = texts.mapInArrow(_count_words, "key long, count long")
    counts = store(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
    frequent, rare = _split_counts(counts, settings)

    # A key's lowest bits decide its class and shared slot, so sums by them give the slots' exact totals.
    cell = F.pmod("key", F.lit(_N_WORD_SHAPES * settings.shared_slots)).alias("cell")
    rare_sums = rare.groupBy(cell).agg(F.sum("count").alias("tokens")).toArrow()
    cells = rare_sums["cell"].to_numpy()
    cell_tokens = rare_sums["tokens"].to_numpy()
    keys = frequent["key"].to_numpy()
    key_tokens = frequent["count"].to_numpy()
    tokens = np.concatenate(
        [np.bincount(cells % _N_WORD_SHAPES, cell_tokens, _N_WORD_SHAPES), key_tokens]
    )

    shapes = np.concatenate([np.arange(_N_WORD_SHAPES), keys % _N_WORD_SHAPES])
    ranks = np.arange(len(shapes)) - _N_WORD_SHAPES
    is_class = (ranks >= 0) & (ranks < settings.word_classes)
    shape_ranks = np.argsort(
        np.argsort(-np.bincount(shapes, tokens * ~is_class), kind="stable")
    )
    shape_classes = np.minimum(shape_ranks, settings.shape_classes - 1)
    classes = np.where(is_class, settings.shape_classes + ranks, shape_classes[shapes])

    own_slots = np.full(len(shapes), -1, np.int32)
    for number in range(settings.shape_classes):
        owners = np.flatnonzero(
            classes[_N_WORD_SHAPES : _N_WORD_SHAPES + settings.embedded_words] == number
        )[: settings.word_slots]
        own_slots[_N_WORD_SHAPES + owners] = settings.shared_slots + np.arange(
            len(owners)
        )

    # Every shared slot holds one word more than was seen, which leaves room for new ones.
    slot_tokens = np.zeros(
        (classes.max() + 1, settings.shared_slots + settings.word_slots)
    )
    slot_tokens[: settings.shape_classes, : settings.shared_slots] = 1
    np.add.at(
        slot_tokens,
        (classes[cells % _N_WORD_SHAPES], cells // _N_WORD_SHAPES),
        cell_tokens,
    )
    np.add.at(
        slot_tokens,
        (
            classes[_N_WORD_SHAPES:],
            _assign_slots(keys, own_slots[_N_WORD_SHAPES:], settings.shared_slots),
        ),
        key_tokens,
    )
    class_tokens = slot_tokens.sum(axis=1)
    vocabulary = Vocabulary(
        index=KeyIndex(keys.view(np.uint64)),
        symbols=np.where(
            ranks < settings.embedded_words, _N_WORD_SHAPES + ranks, shapes
        ),
        classes=classes,
        own_slots=own_slots,
        log_counts=np.concatenate([np.zeros(_N_WORD_SHAPES), np.log(key_tokens)]),
        log_slot_tokens=np.log(np.maximum(slot_tokens, 1)),
        shared_slots=settings.shared_slots,
        class_shares=class_tokens / class_tokens.sum(),
        slot_shares=(slot_tokens / class_tokens[:, None])[: settings.shape_classes],
    )
    return vocabulary, rare.filter(F.col("count") > 1)


def _train_partition(
    batches: Iterable[pa.RecordBatch], head: ModelHead, rate: float
) -> np.ndarray:
    """The number of tokens in a partition, followed by that number times the weights learnt from them."""
    network = head.network.with_flat(head.network.flat())
    tokens = 0
    random = np.random.default_rng(0)
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        keys = _word_keys(words)
        windows, entries = head.examples(words, keys)
        order = random.permutation(len(entries))
        windows, (classes, slots) = windows.take(
            order, axis=0
        ), head.vocabulary.targets(keys[order], entries[order])
        network.learn(windows, classes, rate, slots, _BATCH_TOKENS)
        tokens += len(order)
    return tokens * np.concatenate([[1.0], network.flat()])


def _lookups(
    batches: Iterable[pa.RecordBatch], head: ModelHead
) -> Iterator[pa.RecordBatch]:
    """A row per text with what the head has ``settled``, and one per rare word with the ``times`` it is in the text."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        ids = chunk.select(["doc_id", "row_hash"])
        texts = expand_group_indices(words.counts)[0]
        keys = _word_keys(words)
        scores, rare = head.settle(words, keys)
        settled = np.bincount(texts, scores, len(chunk)).astype(float)
        # These rows only pass through the join, and their hashes spread them over its partitions.
        yield _build_lookup_batch(
            ids,
            ids["row_hash"],
            pa.nulls(len(chunk), pa.int64()),
            words.counts,
            settled,
        )
        if len(rare):
            rare = rare[np.lexsort((keys[rare], texts[rare]))]
            starts, ends = find_runs(texts[rare], keys[rare])
            asked = rare[starts]
            blanks = pa.nulls(len(asked), pa.int64()), pa.nulls(
                len(asked), pa.float64()
            )
            yield _build_lookup_batch(
                ids.take(texts[asked]),
                keys[asked].view(np.int64),
                ends - starts,
                *blanks,
            )


def _build_lookup_batch(ids: pa.RecordBatch, *columns) -> pa.RecordBatch:
    return pa.record_batch(
        [*ids.columns, *columns],
        ["doc_id", "row_hash", "key", "times", "n_tokens", "settled"],
    )
