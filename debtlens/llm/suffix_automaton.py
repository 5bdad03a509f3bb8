"""Word-level suffix automata (Blumer et al., 1985) and matching statistics."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

# Per state: its transitions, its suffix link, and the length of its longest string. State 0 is the initial state.
Automaton = tuple[list[dict], list[int], list[int]]


def build_automaton(words: Iterable[Hashable]) -> Automaton:
    """Build the minimal suffix automaton in linear time. Its paths are the contiguous subsequences of ``words``."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last_state = 0
    for word in words:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while (
            state >= 0
            and (next_state := transitions[state].setdefault(word, last_state))
            == last_state
        ):
            state = suffix_links[state]
        if state < 0:
            continue
        if lengths[next_state] == lengths[state] + 1:
            suffix_links[last_state] = next_state
            continue
        clone = len(transitions)
        transitions.append(transitions[next_state].copy())
        suffix_links.append(suffix_links[next_state])
        lengths.append(lengths[state] + 1)
        suffix_links[next_state] = suffix_links[last_state] = clone
        while state >= 0 and transitions[state][word] == next_state:
            transitions[state][word] = clone
            state = suffix_links[state]
    return transitions, suffix_links, lengths


def matching_statistics(automaton: Automaton, words: Iterable[Hashable]) -> list[int]:
    """Return, for each word, the length of the longest match in the automaton that ends at that word."""
    transitions, suffix_links, lengths = automaton
    match_lengths, state, match_length = [], 0, 0
    for word in words:
        while not (next_state := transitions[state].get(word)) and state:
            state = suffix_links[state]
            match_length = lengths[state]
        if next_state:
            state, match_length = next_state, match_length + 1
        match_lengths.append(match_length)
    return match_lengths
