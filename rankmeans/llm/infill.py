"""Fill-in-the-middle texts, put together by sorting pieces instead of whole texts.

A document is cut at two places drawn from a hash of its id.  Its parts leave the
reading task as pieces of bounded size, keyed by document and place in the
output.  One shuffle that sorts inside its partitions brings each document's
pieces together in output order, and a task passes over them one by one: it can
join them, write them or feed them to a digest without holding a text.

Restoring works the same way.  The marks are looked for in the passing output,
its parts get their old places as keys, and the partition is sorted again.  The
documents already lie together, so this sort needs no second shuffle.

Null texts are empty and stay plain.  Rows are told apart by their place in the
table, so repeated rows and ids each give a row; a null id is drawn for as an
empty one.  Only ``doc_id`` and ``text`` are read, whatever other columns there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.llm.common import read_table

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Keys of a document's facts: before all its pieces, and after them.
FIRST, LAST = -1, 1 << 62
#: Bytes of text for each sorted partition, so that a task sorts in memory however large the table is.
PARTITION_BYTES = 32_000_000

Piece = tuple[tuple[int, int, int], object]


@dataclass(frozen=True)
class Infill:
    """How documents are cut and marked.

    ``moved`` per cent of the documents are rearranged, and of these
    ``suffix_first`` per cent begin with the suffix.  A mark may not begin inside
    itself or another.  ``piece`` is the most code points that travel as one row.
    """

    seed: int = 1
    moved: int = 90
    suffix_first: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    piece: int = 32_768

    def order(self, form: str) -> list[tuple[str, int]]:
        """Marks in output order with the place of the part behind each in the text."""
        prefix, middle, suffix = (self.prefix_mark, 0), (self.middle_mark, 1), (self.suffix_mark, 2)
        return {PREFIX_FIRST: [prefix, suffix, middle], SUFFIX_FIRST: [suffix, prefix, middle], PLAIN: []}[form]


@dataclass
class Facts:
    """What is known of a document beside its text."""

    doc_id: object
    n: int
    form: str
    prefix_chars: int | None = None
    middle_chars: int | None = None
    output_sha256: str | None = None


def plan(doc_id: object, text: str, rule: Infill) -> Facts:
    """Form and cuts of a document, from its id, its length and the marks it holds."""
    digest = hashlib.sha256(f"{rule.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or h3 % 100 >= rule.moved or any(m in text for m, _ in rule.order(PREFIX_FIRST)):
        return Facts(doc_id, n, PLAIN)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    return Facts(doc_id, n, SUFFIX_FIRST if h4 % 100 < rule.suffix_first else PREFIX_FIRST, a, b - a)


def by_document(key: tuple[int, int, int]) -> int:
    return key[0]


def _pieces(text: str, start: int, end: int, size: int) -> Iterator[str]:
    for at in range(start, end, size):
        yield text[at : min(at + size, end)]


def _output(row: int, doc_id: object, text: str, rule: Infill) -> Iterator[Piece]:
    """The facts of a document and then its output's pieces, keyed by document and place."""
    facts = plan(doc_id, text, rule)
    yield (row, FIRST, 0), facts
    if facts.form == PLAIN:
        spans = [("", 0, facts.n)]
    else:
        cuts = [0, facts.prefix_chars, facts.prefix_chars + facts.middle_chars, facts.n]
        spans = [(mark, cuts[part], cuts[part + 1]) for mark, part in rule.order(facts.form)]
    for no, (mark, start, end) in enumerate(spans):
        if mark:
            yield (row, no, 0), mark
        for i, piece in enumerate(_pieces(text, start, end, rule.piece), 1):
            yield (row, no, i), piece


def _sorted(pieces: RDD, partitions: int) -> RDD:
    return pieces.repartitionAndSortWithinPartitions(partitions, by_document)


def _partitions(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return 1 + size // PARTITION_BYTES


def output_pieces(docs: DataFrame, rule: Infill = Infill()) -> RDD:
    """Facts and output pieces of every document, each document's in order within one partition."""
    rows = docs.select(F.monotonically_increasing_id(), "doc_id", F.coalesce("text", F.lit(""))).rdd
    return _sorted(rows.flatMap(lambda r: _output(r[0], r[1], r[2], rule)), _partitions(docs))


def read_parts(form: str, pieces: Iterator[str], rule: Infill) -> Iterator[tuple[int, str]]:
    """Cut an output at its marks: each part's place in the text with the next stretch of it.

    The output may be cut into pieces anywhere, also within a mark.
    """
    ahead = rule.order(form)
    part, held = 0, ""
    for piece in pieces:
        held += piece
        while ahead and (at := held.find(ahead[0][0])) >= 0:
            yield part, held[:at]
            mark, part = ahead.pop(0)
            held = held[at + len(mark) :]
        keep = len(ahead[0][0]) - 1 if ahead else 0
        if len(held) > keep:
            yield part, held[: len(held) - keep]
            held = held[len(held) - keep :]
    yield part, held


def _to_restore(pieces: Iterator[Piece], rule: Infill) -> Iterator[Piece]:
    """Digest each output in passing and key its parts by their places in the text."""
    for row, own in groupby(pieces, lambda p: p[0][0]):
        facts = next(own)[1]
        digest = hashlib.sha256()

        def passing() -> Iterator[str]:
            for _, piece in own:
                digest.update(piece.encode("utf-8", "replace"))
                yield piece

        for i, (part, text) in enumerate(read_parts(facts.form, passing(), rule)):
            if text:
                yield (row, part, i), text
        facts.output_sha256 = digest.hexdigest()
        yield (row, LAST, 0), facts


def restored_pieces(outputs: RDD, rule: Infill = Infill()) -> RDD:
    """Pieces of the texts themselves, in order, and behind each document's its facts.

    ``outputs`` comes from :func:`output_pieces`; equal partitioning spares a shuffle.
    """
    parts = outputs.mapPartitions(lambda pieces: _to_restore(pieces, rule), preservesPartitioning=True)
    return _sorted(parts, outputs.getNumPartitions())


def _digests(pieces: Iterator[Piece]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for (_, part, _), value in pieces:
        if part != LAST:
            digest.update(value.encode("utf-8", "replace"))
            continue
        yield (value.doc_id, value.n, value.form, value.prefix_chars, value.middle_chars, value.output_sha256, digest.hexdigest())
        digest = hashlib.sha256()


def _joined(pieces: Iterator[Piece]) -> Iterator[tuple]:
    for _, own in groupby(pieces, lambda p: p[0][0]):
        facts = next(own)[1]
        yield facts.doc_id, facts.n, facts.form, facts.prefix_chars, facts.middle_chars, "".join(p for _, p in own)


def _schema(docs: DataFrame, rest: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, {rest}"


def infill_texts(docs: DataFrame, rule: Infill = Infill()) -> DataFrame:
    """Training texts: ``doc_id, n, form, prefix_chars, middle_chars, output``, a row for each input row."""
    joined = output_pieces(docs, rule).mapPartitions(_joined)
    return docs.sparkSession.createDataFrame(joined, _schema(docs, "output string"), verifySchema=False)


def infill_digests(docs: DataFrame, rule: Infill = Infill()) -> DataFrame:
    """Digests of every output and of the text restored from it, to check a transformed corpus.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256``, a row for each input row.
    """
    digests = restored_pieces(output_pieces(docs, rule), rule).mapPartitions(_digests)
    return docs.sparkSession.createDataFrame(digests, _schema(docs, "output_sha256 string, restored_sha256 string"), verifySchema=False)


def restore_texts(outputs: DataFrame, rule: Infill = Infill()) -> DataFrame:
    """The texts behind ``doc_id, form, output`` rows, as ``doc_id, text``."""

    def back(rows: Iterator) -> Iterator[tuple]:
        for doc_id, form, output in rows:
            parts = ["", "", ""]
            for part, text in read_parts(form, _pieces(output, 0, len(output), rule.piece), rule):
                parts[part] += text
            yield doc_id, "".join(parts)

    rows = outputs.select("doc_id", "form", F.coalesce("output", F.lit(""))).rdd.mapPartitions(back)
    schema = f"doc_id {outputs.schema['doc_id'].dataType.simpleString()}, text string"
    return outputs.sparkSession.createDataFrame(rows, schema, verifySchema=False)


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of its output and of the restored text."""
    return infill_digests(read_table(spark, data_dir, "documents"))
