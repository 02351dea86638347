"""Personal data: patterns for identifiers, and terms that give a person away by the company they keep.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Their values are the protected entities.  A term discloses an entity when the
corpus hardly ever holds the term without the entity: then whoever reads the
term knows the entity.  How sure that is grows with the texts that hold both, and
a place right beside an identifier counts like one more text.  The information it gives is log2 P(entity | term) /
P(entity); terms above the thresholds are removed from every document, for one
that does not hold the entity gives it away as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.llm.common import bound, read_table, saved

#: What counts as each kind, in the order in which spans of equal start are listed.
#: A match starts where a run of its characters starts or the last match ended, and runs are
#: taken whole, so long runs are read once and the matches are those of the plain patterns
#: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+ and so on.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
TERM = "term"

#: Words on each side of an identifier that stand beside it, and the least length of a term.
NEAR, TERM_CHARS = 6, 4
#: Weight of the doubt against few texts: n of them count n / (n + DOUBT).
DOUBT = 0.5
#: Least share of a term's texts that hold the entity, after doubt, and least information in bits.
CERTAINTY, BITS = 0.8, 8.0
#: Words are runs of letters and digits.
NOT_WORD = r"[^\p{L}\p{N}]+"
#: Rows up to which a table of hashes is sent to every executor; beyond, the join is shuffled.
SMALL = 2_000_000


SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _no_spans() -> Column:
    return F.array().cast(SPANS)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: from the right, every second one counts double."""
    last = F.length(digits) - 1
    figure = lambda i: F.substring(digits, i + 1, F.lit(1)).cast("int")
    value = lambda i: F.when((last - i) % 2 == 1, F.element_at(F.array(*[F.lit(v) for v in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), figure(i) + 1)).otherwise(figure(i))
    return F.aggregate(F.sequence(F.lit(0), last), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    """What a match must satisfy beyond its pattern."""
    digits = _digits(match)
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.substring(part(p), 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str, text: Column) -> Column:
    """All spans of a kind as ``start, kind, end, value``; ``kind`` is its place in the list.

    Splitting at the matches gives the text between them, and so their places.
    """
    pattern = PATTERNS[kind]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    kind_no = F.lit(KINDS.index(kind))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        one = F.array(F.struct(start.alias("start"), kind_no.alias("kind"), end.alias("end"), x["value"].alias("value")))
        return F.struct(end.alias("at"), F.concat(acc["out"], one).alias("out"))

    matched = F.filter(found, lambda x: x["value"].isNotNull())
    out = F.aggregate(matched, F.struct(F.lit(0).alias("at"), _no_spans().alias("out")), step, lambda acc: acc["out"])
    return F.filter(out, lambda s: _holds(kind, s["value"])).cast(SPANS)


def identifier_spans(text: Column) -> Column:
    """Spans of all kinds in one array, by start and then kind; positions are code points, ends exclusive."""
    none = _no_spans()
    sign = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    number = F.regexp_like(text, F.lit("[0-9][ .-]?[0-9]"))
    number_like = {"ip": F.regexp_like(text, F.lit(r"[0-9]\.[0-9]")), "card": number}
    has = sign | number_like
    return F.sort_array(F.concat(*[F.when(has[k], _spans(k, text)).otherwise(none) for k in KINDS]))


def spans_text(spans: Column, names: list[str]) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    name = lambda k: F.element_at(F.array(*[F.lit(n) for n in names]), k + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


@dataclass(frozen=True)
class Disclosure:
    """Thresholds above which a term gives an entity away."""

    doubt: float = DOUBT
    certainty: float = CERTAINTY
    bits: float = BITS


def _to_all(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SMALL else table


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: (F.length(w) >= TERM_CHARS) & ~w.rlike("^[0-9]+$"))


def _beside(text: Column, spans: Column) -> Column:
    """Words that stand beside any of the spans."""
    around = F.lit(NEAR * 24)
    words = lambda t: F.filter(F.split(t, NOT_WORD), lambda w: w != "")
    before = lambda s: F.substring(text, F.greatest(s["start"] - around, F.lit(0)) + 1, F.least(s["start"], around))
    near = lambda s: F.concat(F.slice(F.reverse(words(before(s))), 1, NEAR), F.slice(words(F.substring(text, s["end"] + 1, around)), 1, NEAR))
    return _words(F.array_join(F.flatten(F.transform(spans, near)), " "))


def disclosing_terms(docs: DataFrame, held: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Terms that disclose an entity, as ``term``.

    ``docs`` has ``row, text`` of all documents and ``held`` has ``row, text,
    spans`` of those with identifiers; ``row`` is a hash of the text.  Copies of
    one text count once.
    """
    copies = saved(docs.groupBy("row").agg(F.count("*").alias("copies")), "text-copies")
    rarity = copies.count() / 2**rule.bits
    held = saved(held.dropDuplicates(["row"]), "texts-with-entities")

    # Entities that the same texts hold disclose alike and are one group: a long list of them is no more work than one.
    entity = F.xxhash64(F.lower("value")).alias("entity")
    places = held.select("row", F.explode("spans.value").alias("value")).select("row", entity).distinct()
    of_entity = places.groupBy("entity").agg(F.count("*").alias("entity_docs"), F.bit_xor("row").alias("group"))
    of_entity = _to_all(saved(of_entity.filter(F.col("entity_docs") <= rarity), "rare-entities"))
    groups = places.join(of_entity, "entity").select("row", "group", "entity_docs").distinct()

    marked = lambda words, beside: F.transform(words, lambda w: F.struct(w.alias("term"), F.lit(beside).alias("beside")))
    own = held.select("row", F.inline(F.concat(marked(_words(F.col("text")), 0), marked(_beside(F.col("text"), F.col("spans")), 1))))
    own = own.groupBy("row", "term").agg(F.max("beside").alias("beside"))

    # Each of n copies counts as 1 / n, so texts need not be brought together to count them once.
    repeated = _to_all(copies.filter(F.col("copies") > 1))
    terms = docs.join(repeated, "row", "left").select(
        (1 / F.coalesce("copies", F.lit(1))).alias("share"), F.explode(F.array_distinct(_words(F.col("text")))).alias("term")
    )
    counts = terms.groupBy(F.xxhash64("term").alias("hash")).agg(F.round(F.sum("share")).alias("term_docs"))
    counts = counts.filter(F.col("term_docs") <= rarity / rule.certainty)

    pairs = own.join(counts, F.xxhash64("term") == F.col("hash")).join(groups, "row").groupBy("group", "entity_docs", "term", "term_docs")
    pairs = pairs.agg(F.count("*").alias("both"), F.max("beside").alias("beside"))
    seen = F.col("both") + F.col("beside")
    certainty = F.col("both") * seen / (F.col("term_docs") * (seen + rule.doubt))
    bits = F.log2(certainty * copies.count() / F.col("entity_docs"))
    return pairs.filter((certainty >= rule.certainty) & (bits >= rule.bits)).select("term").distinct()


def _term_spans(text: Column, terms: Column) -> Column:
    """Whole-word places of the terms in a text, whatever their case."""
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.sort_array(terms, asc=False), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    gaps, found = F.split(text, pattern, F.lit(-1)), F.regexp_extract_all(text, pattern, F.lit(0))
    start = lambda i: F.aggregate(F.slice(gaps, 1, i + 1), F.lit(0), lambda s, g: s + F.length(g)) + F.aggregate(
        F.slice(found, 1, i), F.lit(0), lambda s, g: s + F.length(g)
    )
    return F.transform(found, lambda v, i: F.struct(
        start(i).alias("start"), F.lit(len(KINDS)).alias("kind"), (start(i) + F.length(v)).alias("end"), v.alias("value")
    ))


def find_personal_data(docs: DataFrame, text_col: str = "text", rule: Disclosure = Disclosure()) -> DataFrame:
    """Add ``pii_spans`` (identifiers) and ``pii_terms`` (disclosing terms) to every row.

    Both are arrays of ``start, kind, end, value`` in order of start.  Terms are
    looked for in all documents, and never inside an identifier.  A null text counts as empty.  Other columns stay;
    columns named like the two new ones are replaced.
    """
    docs = docs.drop("pii_spans", "pii_terms")
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = bound(docs, pii_spans=identifier_spans(text))
    texts = docs.select(F.xxhash64(text).alias("row"), text.alias("text"))
    held = found.filter(F.size("pii_spans") > 0).select(F.xxhash64(text).alias("row"), text.alias("text"), F.col("pii_spans").alias("spans"))
    disclosing = saved(disclosing_terms(texts, held, rule), "disclosing-terms")
    if disclosing.isEmpty():
        return found.withColumn("pii_terms", _no_spans())
    words = docs.select(F.xxhash64(text).alias("_row"), F.explode(F.array_distinct(_words(text))).alias("term"))
    of_row = saved(words.join(_to_all(disclosing), "term").groupBy("_row").agg(F.collect_set("term").alias("_terms")), "texts-with-terms")
    out = found.join(of_row, F.xxhash64(text) == F.col("_row"), "left")
    free = lambda t: ~F.exists("pii_spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    terms = F.when(F.col("_terms").isNotNull(), F.filter(_term_spans(text, F.col("_terms")), free)).otherwise(_no_spans())
    return out.withColumn("pii_terms", terms.cast(SPANS)).drop("_row", "_terms")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span by ``[KIND]``; of overlapping spans the first one's name stands for all."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in [*KINDS, TERM]])
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        out = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.element_at(names, s["kind"] + 1))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    rest = lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` replaced by its kind; null stays null."""
    found = find_personal_data(docs, text_col)
    spans = F.sort_array(F.concat("pii_spans", "pii_terms"))
    return found.withColumn(text_col, redact(F.col(text_col), spans)).select(*docs.columns)


def find_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the identifiers' places, and all places."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("pii_spans", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    names = [*KINDS, TERM]
    return found.select(
        "doc_id", *[count(k) for k in KINDS],
        F.sha2(spans_text(F.col("pii_spans"), names), 256).alias("base_sha256"),
        spans_text(F.sort_array(F.concat("pii_spans", "pii_terms")), names).alias("spans"),
    )
