"""Mix a corpus to target shares of sources, languages and topics.

Documents are counted into cells of equal source, language and topic.  Iterative
proportional fitting rakes the cells' token weights: each round scales them to the
target shares of one margin after the other, until all margins hold.  Every
document is then drawn with its cell's calibrated probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.llm.common import bound, read_table, saved

MARGINS = ("source", "lang", "topic")
#: Share of its last miss that a round must undercut to count as progress.
STALLED = 0.999
#: Cells up to which their probabilities are sent to every executor; beyond, the join is shuffled.
SMALL = 500_000


@dataclass(frozen=True)
class Mix:
    """What the mixture should look like.

    A value's target share is its share of tokens to the power ``flatten``,
    scaled to a sum of 1: 1 keeps shares as they are, 0 makes all values equal.
    ``keep`` is the part of all tokens that is drawn.  Fitting ends when no
    margin is off by more than ``tolerance``, or when rounds bring the margins no
    nearer, because no weights of the cells can meet all of them.
    """

    flatten: float = 0.7
    keep: float = 0.5
    tolerance: float = 0.001
    seed: int = 7


def tokens_of(text: Column) -> Column:
    """Tokens of a text by its size: one for every four bytes, at least one."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse topic told by a text's form: ``figures``, ``lists``, ``notes`` or ``prose``."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    figures = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    lines = F.length(text) - F.length(F.translate(text, "\n", ""))
    return (
        F.when(figures * 25 > size, "figures").when(lines * 80 > size, "lists").when(size < 1000, "notes").otherwise("prose")
    )


def rake(cells: DataFrame, mix: Mix) -> DataFrame:
    """Add ``weight`` to cells of ``source, lang, topic, tokens``: the token share each should have."""
    total = F.sum("tokens")
    targets = {}
    for m in MARGINS:
        powers = cells.groupBy(m).agg(F.pow(total, F.lit(mix.flatten)).alias("p"))
        whole = powers.agg(F.sum("p").alias("all"))
        targets[m] = saved(powers.join(F.broadcast(whole)).select(m, (F.col("p") / F.col("all")).alias("target")), f"target-{m}")
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    before = math.inf
    while True:
        off = []
        for m in MARGINS:
            sums = fitted.groupBy(m).agg(F.sum("weight").alias("now")).join(targets[m], m)
            fitted = fitted.join(sums, m).withColumn(f"off_{m}", F.abs(F.col("now") - F.col("target")))
            fitted = fitted.withColumn("weight", F.col("weight") * F.col("target") / F.col("now")).drop("now", "target")
            off.append(f"off_{m}")
        fitted = saved(fitted, "raked")
        far = fitted.agg(F.max(F.greatest(*off))).first()[0]
        fitted = fitted.drop(*off)
        if far is None or far <= mix.tolerance or far > before * STALLED:
            return fitted
        before = far


def _known(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("unknown"))


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _lot(mix: Mix) -> Column:
    """A number from 0 to 1 drawn from a document's id and text, so that runs repeat."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.xxhash64(_text()), F.lit(mix.seed)), 11) / F.lit(float(1 << 53))


def facts_of(docs: DataFrame, mix: Mix) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens, lot`` of every row, saved for the passes of the fit."""
    facts = bound(docs.select("doc_id", "text", "source", "lang"), topic=topic_of(F.col("text")), n_tokens=tokens_of(F.col("text")), lot=_lot(mix))
    return saved(facts.select("doc_id", *[_known(c).alias(c) for c in ("source", "lang")], "topic", "n_tokens", "lot"), "mix-facts")


def cell_odds(facts: DataFrame, mix: Mix) -> DataFrame:
    """``source, lang, topic, probability`` of every cell; one whose tokens do not suffice is taken whole."""
    cells = saved(facts.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "mix-cells")
    everything = cells.agg(F.sum("tokens")).first()[0] or 0
    share = F.col("weight") * F.lit(mix.keep * everything) / F.col("tokens")
    odds = saved(rake(cells, mix).select(*MARGINS, F.least(share, F.lit(1.0)).alias("probability")), "mix-odds")
    return F.broadcast(odds) if odds.count() <= SMALL else odds


def draw_probabilities(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Cell, tokens, probability and choice of every row: ``doc_id, source, lang, topic, n_tokens, probability, chosen``.

    Null sources and languages are values of their own, named ``unknown``; a null
    text is empty.  Whether a row is chosen depends on its id and text alone, so
    equal rows are chosen together and runs repeat.
    """
    facts = facts_of(docs, mix)
    drawn = facts.join(cell_odds(facts, mix), list(MARGINS)).withColumn("chosen", F.col("lot") < F.col("probability"))
    return drawn.select("doc_id", *MARGINS, "n_tokens", "probability", "chosen")


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The chosen documents, with the columns of ``docs``; the draw is made where the texts are read."""
    odds = cell_odds(facts_of(docs, mix), mix).select(*[F.col(c).alias(f"_mix_{c}") for c in MARGINS], F.col("probability").alias("_mix_odds"))
    same = (_known("source") == F.col("_mix_source")) & (_known("lang") == F.col("_mix_lang")) & (topic_of(F.col("text")) == F.col("_mix_topic"))
    return docs.join(odds, same & (_lot(mix) < F.col("_mix_odds")), "left_semi")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is drawn for the mixture, and whether it is."""
    return draw_probabilities(read_table(spark, data_dir, "documents"))
