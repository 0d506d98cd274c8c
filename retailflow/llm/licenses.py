"""Recognise licence texts by a digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the statement that names the copyright
holder.  All that is levelled before hashing, so a text is recognised by one lookup in a small table of known
digests, with no comparison of texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_texts import KNOWN_TEXTS

#: Spellings that make no difference to a licence, each with the one used in canonical texts.
SAME_SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non commercial": "noncommercial", "favour": "favor", "modelled": "modeled", "honour": "honor",
    "authorisation": "authorization", "organisation": "organization", "copyright owner": "copyright holder", "merchantibility": "merchantability",
    "per cent": "percent", "whilst": "while", "wilful": "willful", "fulfil": "fulfill", "centre": "center", "programme": "program",
    "https": "http",
}
_SPELLINGS = re.compile(r"\b(?:" + "|".join(sorted(map(re.escape, SAME_SPELLINGS), key=len, reverse=True)) + r")\b")
_MARKS = re.compile(r"[\W_]+")
#: Licences name their holder in these clauses too.
_PARTIES = re.compile(r"\b(neither the name of|software is provided by|in no event shall) (?:\w+ ){1,24}?(?=nor the names of|as is\b|be liable\b)")

#: What often follows the name of a licence in a notice.
_POINTER = re.compile(
    r"(?: (?:please )?(?:see|refer to|a copy is in) (?:the )?(?:accompanying |included )?(?:license|copying)(?: (?:md|txt|rst))?(?: file)?"
    r"(?: for (?:more |full |further )?(?:details|information|terms))?| the license)\Z"
)

_MARGIN = r"[ \t\r#*/;-]*"  # what may stand before a line in a comment
_PARAGRAPH_END = re.compile(rf"\n{_MARGIN}(?:\n|\Z)|\Z")
_YEAR = r"(?:[0-9]{4}\b|<year>|\[year\]|\[yyyy\])"
_SIGN = r"(?:\(c\)|©|&copy;)"
_DATED = rf"\bcopyright\s*(?:{_SIGN}|(?={_YEAR}))|{_SIGN}\s*(?:copyright\b|(?={_YEAR}))"
#: Without sign and year, only a paragraph of its own names a holder; these words after "copyright" speak of the right.
_UNDATED = rf"(?:\A|(?<=\n)){_MARGIN}copyright\s+(?!(?:holder|owner|notice|law|license|licence|statement|and|or|is|in|to|of|the)s?\b)(?=\w)"
_HOLDER = re.compile(rf"(?P<dated>{_DATED})|{_UNDATED}")
#: Words that follow the name of a holder.
_AFTER_HOLDER = re.compile(
    _DATED + "|" + r"\b(?:permission is hereby|permission to use|redistribution and use|everyone is permitted|all rights reserved"
    r"|(?:dual )?licen[sc]ed under|(?:released|distributed|available|published) under|use of this source code|subject to the terms"
    r"|this (?:program|library|software|work|file|project|code|source code|product|package|page|document) (?:is|comes|may))\b".replace(" ", r"[\s#*/;-]+")
)
_RESERVED = re.compile(r"\ball\s+rights\s+reserved\b")
_LONGEST_HOLDER = 300


def _without_holders(text: str) -> str:
    """A text in lower case without the statements that name copyright holders, wherever its lines break.

    A statement ends where the licence goes on in known words, or with a short paragraph.  In a longer paragraph
    in other words it ends with its line.
    """
    if "copyright" not in text and "(c)" not in text and "©" not in text and "&copy;" not in text:
        return text
    kept, at = [], 0
    while found := _HOLDER.search(text, at):
        start, after = found.span()
        end = _PARAGRAPH_END.search(text, after).start()
        line_end = text.find("\n", after, end)
        stop = None
        if found["dated"] is not None or _begins_paragraph(text, start):
            if following := _AFTER_HOLDER.search(text, after, min(end, after + _LONGEST_HOLDER)):
                stop = following.start()
            elif end - after <= _LONGEST_HOLDER:
                stop = end
            elif found["dated"] is not None:
                stop = line_end if line_end >= 0 else after
        kept += [text[at:after]] if stop is None else [text[at:start], " "]
        at = after if stop is None else stop
    return "".join([*kept, text[at:]])


_BLANK_BEFORE = re.compile(rf"(?:\A|\n){_MARGIN}\n\Z")


def _begins_paragraph(text: str, at: int) -> bool:
    return at == 0 or bool(_BLANK_BEFORE.search(text, max(0, at - 80), at))


def canonical_text(text: str) -> str:
    """A text in lower case without copyright holders and punctuation, in one spelling, with single spaces."""
    text = _RESERVED.sub(" ", _without_holders(text.lower()))
    text = _SPELLINGS.sub(lambda m: SAME_SPELLINGS[m[0]], _MARKS.sub(" ", text)).strip()
    return _POINTER.sub("", _PARTIES.sub(r"\1 ", text))


def canonical_digest(text: str) -> str:
    """SHA-256 of the canonical text, as lowercase hex."""
    return hashlib.sha256(canonical_text(text).encode()).hexdigest()


_GAP = re.compile(rf"\n(?:{_MARGIN}\n)+")


def _statements(text: str) -> Iterator[str]:
    """The lines of a text, and its paragraphs of several lines if it speaks of a licence."""
    yield from text.split("\n")
    if re.search("(?i)licen[sc]e", text):
        yield from (p for p in _GAP.split(text) if "\n" in p)


def scan_licenses(docs: DataFrame, known: Mapping[str, tuple[str, ...]] = KNOWN_TEXTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences per document: ``doc_id, text_digest, license, notices``.

    ``license`` is the licence that the whole text is, or null; ``notices`` lists the licences that single lines or
    paragraphs of it state.  ``known`` maps names to texts, whole licences and notices alike.  A null text counts as empty; rows that share an id are
    reported as one, with the notices of all.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                ids, line, digest = [], [], []
                for i, text in zip(batch.column("doc_id")[a : a + 500].to_pylist(), batch.column("text")[a : a + 500].to_pylist()):
                    lines = {canonical_digest(x) for x in _statements(text or "") if len(x) <= longest}
                    ids += [i] * (1 + len(lines))
                    line += [False] + [True] * len(lines)
                    digest += [canonical_digest(text or ""), *lines]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(line), pa.array(digest)], ["doc_id", "line", "digest"])

    notices = [(name, t) for name, texts in known.items() for t in texts]
    longest = 2 * max((len(t) for _, t in notices), default=0)  # a longer line is no known text
    table = docs.sparkSession.createDataFrame(
        sorted({canonical_digest(t): name for name, t in notices}.items()) or [("", "")], "digest string, name string"
    )
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return (
        texts.mapInArrow(digests, "doc_id bigint, line boolean, digest string")
        .join(F.broadcast(table), "digest", "left")  # one row per known text
        .groupBy("doc_id")
        .agg(
            F.min(F.when(~F.col("line"), F.col("digest"))).alias("text_digest"),
            F.min(F.when(~F.col("line"), F.col("name"))).alias("license"),
            F.sort_array(F.collect_set(F.when(F.col("line"), F.col("name")))).alias("notices"),
        )
    )
