"""Search for short licence notices, exact phrases and misspelt notices alike.

A notice with at most k edits still holds one of its k + 1 pieces unchanged, so
a text without any piece is left alone; around the others the bounded-error
matcher of ``regex`` confirms the notice and reports its span.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOTICES = {"licensed under the apache license": "apache", "released under the mit license": "mit",
           "licensed under the gnu general public license": "gpl", "all rights reserved": "reserved",
           "licensed under cc by": "cc-by"}
#: Letters, digits and all non-ASCII bytes stay, the rest becomes space.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def find_phrase(line: bytes, phrase: str) -> Iterator[int]:
    """Starts of the phrase, as whole words, in words that single spaces surround."""
    wanted, at = f" {phrase} ".encode(), -1
    while (at := line.find(wanted, at + 1)) >= 0:
        yield at


def split_notice(notice: str, edits: int) -> list[tuple[int, bytes]]:
    size = -(-len(notice) // (edits + 1))
    return [(i, notice[i:i + size].encode()) for i in range(0, len(notice), size)]


def scan_licenses(docs: DataFrame, edits: int = 2) -> DataFrame:
    """Exact phrases and notices with up to ``edits`` edits of every text.

    ``spans`` lists label, first byte and end in the normalised text, and edits.
    Null and empty texts have no words and no labels.
    """
    notices = [(label, len(n), split_notice(n, edits), regex.compile(b"(?b)(?:%s){e<=%d}" % (n.encode(), edits))) for n, label in NOTICES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().lower().translate(WORD_BYTES).split()
                line = b" " + b" ".join(words) + b" "
                places, base, spans = [], set(), set()
                for phrase, label in PHRASES.items():
                    word, last = 0, 0
                    for at in find_phrase(line, phrase):
                        word, last = word + line.count(b" ", last, at), at
                        places.append(word)
                        base.add(label)
                for label, size, pieces, pattern in notices:
                    for shift, piece in pieces:
                        at = -1
                        while (at := line.find(piece, at + 1)) >= 0:
                            lo = max(0, at - shift - edits)
                            if m := pattern.search(line, lo, at - shift + size + edits):
                                spans.add((label, m.start(), m.end(), sum(m.fuzzy_counts)))
                best = min((s[3] for s in spans), default=None)
                score = 1.0 if base else 0.0 if best is None else 1 - best / 10
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | {s[0] for s in spans})), score, [",".join(map(str, s)) for s in sorted(spans)]))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string())]
            columns = list(zip(*rows)) or [()] * 8
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                  ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<string>")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every row of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
