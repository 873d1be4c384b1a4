"""Fill-in-the-middle examples: a document is cut in three and its middle moved
to the end, so that a model learns to fill gaps from both sides.

Cuts are drawn in lines or in characters (code points), while texts are handled
as UTF-8. A sparse index lists only the characters of more than one byte; between
them, positions in bytes and in characters differ by a constant.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import map_batches, utf8

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class CharacterIndex:
    """Converts positions in a UTF-8 text between bytes and characters."""

    def __init__(self, data: bytes):
        text = np.frombuffer(data, np.uint8)
        self.at_byte = np.flatnonzero(text >= 0xC0)
        lead = text[self.at_byte]
        more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(more)])
        self.at_character = self.at_byte - self.excess[:-1]

    def to_bytes(self, characters: int) -> int:
        return int(characters + self.excess[np.searchsorted(self.at_character, characters)])

    def to_characters(self, at: int) -> int:
        return int(at - self.excess[np.searchsorted(self.at_byte, at)])


def line_ends(data: bytes) -> np.ndarray:
    """Byte positions after each line; text after the last line break is a line too."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return ends if not data or data.endswith(b"\n") else np.append(ends, len(data))


def _draws(seed: int, doc_id: str) -> list[Column]:
    """Four whole numbers that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Turn ``docs`` (doc_id, text) into fill-in-the-middle examples.

    Both cuts lie between units (``line`` or ``character``) and are drawn from the
    seed and the doc_id, as are the ``percent`` of documents that are cut and the
    share of those that start with the suffix. Returns a row for each document:
    doc_id, units, form, prefix_chars, middle_chars, text. Form ``psm`` has
    prefix, suffix and middle, each after its mark; ``spm`` starts with the suffix;
    ``plain`` is the text as it was. Empty and null texts and those that hold a
    mark stay plain, with null prefix_chars and middle_chars. Repeated rows give equal
    examples; all documents without an id share their draws.

    Each mark must have two characters or more and start with a character that
    none has further on, so that :func:`original_text` finds the marks again.
    """
    starts = {m[:1] for m in marks}
    if len(set(marks)) < 3 or any(len(m) < 2 or starts & set(m[1:]) for m in marks):
        raise ValueError("marks must differ and start with a character that none has further on")
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit {unit}")
    before_prefix, before_suffix, before_middle = coded = [m.encode() for m in marks]

    def cut(data: bytes, draws: tuple[int, ...]) -> tuple:
        index = CharacterIndex(data)
        ends = line_ends(data) if unit == "line" else None
        units = len(ends) if unit == "line" else index.to_characters(len(data))
        first, second, chosen, order = draws
        if not data or chosen % 100 >= percent or any(m in data for m in coded):
            return units, "plain", None, None, data
        cuts = sorted((first % (units + 1), second % (units + 1)))
        if unit == "line":
            low, high = (int(ends[c - 1]) if c else 0 for c in cuts)
            low_chars, high_chars = index.to_characters(low), index.to_characters(high)
        else:
            (low_chars, high_chars), (low, high) = cuts, map(index.to_bytes, cuts)
        prefix, middle, suffix = data[:low], data[low:high], data[high:]
        parts = [before_prefix, prefix, before_suffix, suffix]
        form = "spm" if order % 100 < suffix_first_percent else "psm"
        if form == "spm":
            parts = parts[2:] + parts[:2]
        text = b"".join([*parts, before_middle, middle])
        return units, form, low_chars, high_chars - low_chars, text

    names = ["units", "form", "prefix_chars", "middle_chars", "text"]

    def run(batch):
        draws = zip(*[batch.column(f"draw_{i}").to_pylist() for i in range(4)])
        made = [cut(text, own) for text, own in zip(utf8(batch.column("text")), draws)]
        columns = dict(zip(names, map(list, zip(*made)))) if made else {n: [] for n in names}
        columns["text"] = [t.decode() for t in columns["text"]]
        return {"doc_id": batch.column("doc_id")} | columns

    drawn = [d.alias(f"draw_{i}") for i, d in enumerate(_draws(seed, "doc_id"))]
    schema = "doc_id long, units long, form string, prefix_chars long, middle_chars long, text string"
    return map_batches(docs.select("doc_id", "text", *drawn), run, schema)


def original_text(
    text: str = "text", form: str = "form", marks: tuple[str, str, str] = MARKS
) -> Column:
    """The document's text before it was cut, from an example and its form."""
    parts = F.split(text, "|".join(f"\\Q{m}\\E" for m in marks))
    joined = lambda *order: F.concat(*[F.get(parts, F.lit(i)) for i in order])
    whole = F.when(F.col(form) == "psm", joined(1, 3, 2)).when(F.col(form) == "spm", joined(2, 3, 1))
    return whole.otherwise(F.col(text))
