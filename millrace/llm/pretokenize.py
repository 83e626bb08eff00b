"""Split texts into the pieces of byte-level BPE without regular expressions.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point becomes a symbol, each symbol a transition function of a small
automaton. Composition of such functions is associative, so the state before
every character comes from a blocked parallel scan in numpy: all rows of a block
matrix advance together.
"""

from __future__ import annotations

import functools

import numpy as np
import tiktoken

# Code-point classes, and the symbols that refine them by what follows.
LETTER, NUMBER, OTHER, WHITE, PREFIX_SPACE, LONE_WHITE, SHORT_SUFFIX, LONG_SUFFIX = range(8)
# States: FREE starts a new piece next; PREFIX has read the space that belongs to the next piece;
# ONE_LEFT and TWO_LEFT still read letters of a contraction.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, PREFIX, ONE_LEFT, TWO_LEFT = range(8)
RESET = 8  # added to a symbol at the start of a text
# White_Space of Unicode
WHITE_SPACE = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
BLOCK = 256


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a symbol, and whether the symbol starts a piece."""
    if symbol == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return state - 1 if state == TWO_LEFT else FREE, False
        return IN_LETTERS, state not in (IN_LETTERS, PREFIX)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, PREFIX)
    if symbol in (OTHER, SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHER, PREFIX):
            return IN_OTHER, False
        return {OTHER: IN_OTHER, SHORT_SUFFIX: ONE_LEFT, LONG_SUFFIX: TWO_LEFT}[symbol], True
    if symbol == WHITE:
        return IN_WHITE, state != IN_WHITE
    return PREFIX if symbol == PREFIX_SPACE else FREE, True


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point.

    Letters and numbers are those that the tokenizer library finds, whose Unicode version can be newer than Python's.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))  # all but surrogates
    single_bytes = {bytes([b]): b for b in range(256)}
    for category, kind in (("L", LETTER), ("N", NUMBER)):
        finder = tiktoken.Encoding(category, pat_str=rf"\p{{{category}}}+", mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(finder.encode_ordinary(everything)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    table[list(WHITE_SPACE)] = WHITE
    return table


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(next state, starts a piece) by state and symbol; function ids by symbol, their composition, and their values."""
    after, starts = np.zeros((8, 16), np.uint8), np.zeros((8, 16), bool)
    for state in range(8):
        for symbol in range(16):
            after[state, symbol], starts[state, symbol] = _step(FREE if symbol >= RESET else state, symbol % RESET)
    ids = {tuple(range(8)): 0}  # 0: the identity
    symbols = [ids.setdefault(tuple(after[:, s].tolist()), len(ids)) for s in range(16)]
    functions = list(ids)
    done = 0
    while done < len(functions):  # close the set under composition
        for f in list(functions):
            for pair in ((f, functions[done]), (functions[done], f)):
                both = tuple(pair[1][x] for x in pair[0])
                if both not in ids:
                    ids[both] = len(ids)
                    functions.append(both)
        done += 1
    compose = np.array([[ids[tuple(g[x] for x in f)] for g in functions] for f in functions], np.uint16)
    return after, starts, np.array(symbols, np.uint16), compose, np.array(functions, np.uint8)


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol."""
    after, _, ids, compose, values = _automaton()
    rows = -(-len(symbols) // BLOCK)
    padded = np.full(rows * BLOCK, LETTER, np.uint8)
    padded[: len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)
    total = ids[columns[0]]
    for column in columns[1:]:
        total = compose[total, ids[column]]
    entry, whole = np.zeros(rows, np.uint8), 0
    for row, function in enumerate(total[:-1].tolist(), 1):
        whole = int(compose[whole, function])
        entry[row] = values[whole, FREE]
    before, state = np.empty_like(columns), entry
    for j, column in enumerate(columns):
        before[j] = state
        state = after[state, column]
    return before.T.reshape(-1)[: len(symbols)]


def piece_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(byte offset of each piece and the end, index of each text's first piece and the end) of UTF-8 texts."""
    if not len(data):
        return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    bounds = np.searchsorted(at, offsets)
    symbols = _classes()[points]
    white = symbols == WHITE
    before_text = np.zeros(len(points) + 1, bool)  # the next character is not white space of the same text
    before_text[: len(points) - 1] = ~white[1:]
    before_text[bounds[1:] - 1] = False
    last = np.flatnonzero(white & before_text[:-1])
    symbols[last] = np.where(points[last] == 32, PREFIX_SPACE, LONE_WHITE)
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        left = bounds[np.searchsorted(bounds, quotes, side="right")] - quotes - 1
        one = np.where(left >= 1, points[np.minimum(quotes + 1, len(points) - 1)], 0)
        two = np.where(left >= 2, points[np.minimum(quotes + 2, len(points) - 1)], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)
        symbols[quotes[short]] = SHORT_SUFFIX
        symbols[quotes[long]] = LONG_SUFFIX
    first = bounds[:-1][np.diff(bounds) > 0]
    symbols[first] += RESET
    # inside a run of one symbol nothing starts, unless a contraction's letters may end there
    keep = np.ones(len(symbols), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=keep[1:])
    keep[first] = True
    for ahead in (2, 3):
        keep[np.minimum(quotes + ahead, len(symbols) - 1)] = True
    kept = np.flatnonzero(keep)
    symbols = symbols[kept]
    starts = kept[_automaton()[1][_states_before(symbols), symbols]]
    return np.append(at[starts], len(data)), np.searchsorted(starts, bounds)
