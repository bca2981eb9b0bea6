"""Finding passages of benchmark items in documents.

The windows of all items, ten words each, go into one Aho-Corasick automaton
over normalised words.  A document is scanned once, whatever the number of
items, and the places found are mapped back to its original text.
"""

from __future__ import annotations

import re
import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.groups import checkpointed
from offerloom.llm.rows import add_computed, set_aside
from offerloom.llm.words import words

WINDOW_WORDS = 10
#: Characters of benchmark text in one automaton (about 60 bytes of memory each).
AUTOMATON_CHARS = 2_000_000
#: ``words`` as a pattern on the original text, for the offsets of found words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, spans array<struct<first:long,last:long,start:long,stop:long>>, items array<string>"


def _spaced(found: list[bytes]) -> str:
    """Words between single spaces, one character for each byte."""
    return (b" " + b" ".join(found) + b" ").decode("latin-1")


def automaton_of(items: list[tuple[str, str]], window_words: int = WINDOW_WORDS):
    """Automaton over the windows of ``items`` (id, text); None if they have no words.

    An item shorter than a window is one window.  Each window knows its number,
    its length in words and the items that hold it.
    """
    held: dict[str, tuple[int, int, set[str]]] = {}
    for item, text in items:
        found = words(text)
        for k in range(max(1, len(found) - window_words + 1) if found else 0):
            window = found[k : k + window_words]
            held.setdefault(_spaced(window), (len(held), len(window), set()))[2].add(item)
    if not held:
        return None
    automaton = ahocorasick.Automaton()
    for text, value in held.items():
        automaton.add_word(text, value)
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton) -> tuple[int, list[tuple[int, int, int, int]], set[str]]:
    """Number of words, hit spans (first and last word, start and end character) and items."""
    found = words(text)
    spaced = _spaced(found)
    hits, items, seen = [], set(), set()
    for end, (number, length, holders) in automaton.iter(spaced) if automaton else ():
        hits.append((end, length))
        if number not in seen:
            seen.add(number)
            items |= holders
    if not hits:
        return len(found), [], items
    spaces = np.cumsum(np.frombuffer(spaced.encode("latin-1"), np.uint8) == 32)
    ends, lengths = np.array(hits).T
    last = spaces[ends] - 2
    change = np.zeros(len(found) + 1, int)
    np.add.at(change, last - lengths + 1, 1)
    np.add.at(change, last + 1, -1)
    hit = np.r_[0, (np.cumsum(change)[:-1] > 0).astype(int), 0]
    firsts, lasts = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1) - 1
    places = [m.span() for m in WORD.finditer(text)]
    return len(found), [(int(a), int(b), places[a][0], places[b][1]) for a, b in zip(firsts, lasts)], items


def _united(spans: list) -> list:
    """Spans sorted and merged where they share or adjoin words."""
    out: list = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1] + 1:
            if span[1] > out[-1][1]:
                out[-1] = (out[-1][0], span[1], out[-1][2], span[3])
        else:
            out.append(span)
    return out


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, automaton_chars: int = AUTOMATON_CHARS
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are the hit passages (first and last word, start and end
    character of the original text), ``items`` the sorted ids, as strings, of
    the benchmark items with a window in the document, ``n_hit`` the words
    inside ``spans``.  Null texts have no words; items with null id or no words
    are never found.  Columns named like the added ones are replaced.  A benchmark of more than ``automaton_chars`` characters
    is cut into parts of about that size, and the documents are scanned once
    for each.
    """
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // automaton_chars))
    for part in range(parts):
        of_part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = [(r.item_id, r.text) for r in of_part.collect()]  # of bounded size

        def start(items=items):
            automaton = automaton_of(items, window_words)

            def run(texts, *earlier):
                found = [scan(t, automaton) for t in texts]
                if earlier:
                    found = [(n, _united([*(tuple(s.values()) for s in a), *b]), i.union(j)) for (n, b, i), a, j in zip(found, *earlier)]
                spans = [[dict(zip(("first", "last", "start", "stop"), s)) for s in of_text] for _, of_text, _ in found]
                return [n for n, _, _ in found], spans, [sorted(i) for _, _, i in found]

            return run

        docs = add_computed(checkpointed(docs) if part else docs, ["text", "spans", "items"] if part else ["text"], start, FOUND)
    return docs.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that hold a window of the benchmark."""
    docs, columns = set_aside(docs, ["text"])
    return find_benchmark(docs, benchmark, window_words).where("n_hit = 0").select(*columns)
