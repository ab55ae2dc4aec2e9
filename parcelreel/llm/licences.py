"""Find licence notices in texts and name their licence family.

Wrapped lines are joined to paragraphs first. Those that mention licensing or
may hold a known notice are classified by a logistic regression on their words
and word pairs, trained on names and wording of licences against ordinary
sentences. Its probabilities are calibrated on sentences kept from training. A
prediction stands when its probability is high enough and the paragraph has the
name or the wording of that family; otherwise the licence is unknown.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.llm.licence_texts import (
    HELD_OUT_MENTIONS, HELD_OUT_SENTENCES, MENTIONS, NAMES, SENTENCES, TEXTS,
)

UNKNOWN = "unknown"

#: The line end, and the number of the next line, between two lines of a wrapped paragraph. The first line does not end a
#: sentence and the second is not blank. A line under 40 characters may also end by itself, so what follows it must go on
#: in small letters or with a word from the middle of a licence's name.
WRAP = (
    r"""\n(?:(?<=[^\n\x0B]{39}[\p{L}\p{N},;()"'-]\r?\n)[0-9]+\x0B(?=[^\n\p{L}\p{N}]*[\p{L}\p{N}])"""
    r"""|(?<=[\p{L}\p{N},;()"'-]\r?\n)[0-9]+\x0B"""
    r"""(?=[^\n\p{L}\p{N}]*(?:\p{Ll}|(?:General|Lesser|Affero|Public|Commons|Attribution|License|Licence|Version|Software|Foundation)\b)))"""
)
MENTION = r"(?i)licen[sc]"
#: Words so frequent in any text that the search for notices starts from others where it can.
FREQUENT = frozenset((
    "a all and any are authors available be by charge code commercial conditions copies copy except file following for free general in "
    "including international is it later limitation made materials may means not obtain of or other out person program provided public "
    "published purpose rights sell software source terms that the this to under use version with without work you"
).split())
#: Short words that are rare outside notices.
ACRONYMS = frozenset("agpl bsd cc gnu gpl isc lgpl mpl spdx".split())


def templates() -> list[tuple[str, str]]:
    """(family, phrase) of the names, without versions, and texts that notices have; a single word needs the one beside it."""
    named = {(f, re.split(r"(?i)[\s,-]+(?:v\.?|version)?\s*\d", name)[0]) for f, names in NAMES.items() for name in names}
    phrases = {(f, p) for f, name in named for p in ([name] if len(_words(name)) > 1 else [f"{name} license", f"identifier {name}"])}
    return sorted(phrases) + [(f, text) for f, texts in TEXTS.items() for text in texts]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def cue(least_wording: float) -> str:
    """A pattern for texts that mention licensing, have a licence's whole name or this share of the word pairs of its text.

    Of each text so many words are taken, rare and long ones first, that the
    pairs without any of them, and without a mention, are less than that share.
    A name needs one word.
    """
    by_rarity = lambda word: (word in FREQUENT or len(word) < 5 and word not in ACRONYMS or word.isdigit(), -len(word), word)
    chosen: set[str] = set()
    for template in (text for texts in TEXTS.values() for text in texts):
        found = _words(template)
        both = {pair for pair in zip(found, found[1:])}
        unmentioned = {pair for pair in both if not any(re.search(MENTION, word) for word in pair)}
        for word in sorted(set(found), key=by_rarity):
            if sum(chosen.isdisjoint(pair) for pair in unmentioned) < least_wording * len(both):
                break
            chosen.add(word)
    for _, name in templates():
        if not re.search(MENTION, name) and chosen.isdisjoint(_words(name)):
            chosen.add(min(_words(name), key=by_rarity))
    return rf"{MENTION}|(?<![a-z0-9])(?:{'|'.join(sorted(chosen))})(?![a-z0-9])"


def words(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs(found: Column) -> Column:
    """Distinct neighbouring word pairs."""
    most = F.greatest(F.size(found) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(found, 1, most), F.slice(found, 2, most), lambda a, b: F.concat_ws(" ", a, b)))


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text, each after the number of its first line and a vertical tab."""
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.concat(i.cast("string"), F.lit("\v"), line))
    return F.split(F.regexp_replace(F.array_join(numbered, "\n"), WRAP, " "), "\n")


def log_odds(probability: Column) -> Column:
    sure = F.least(F.greatest(probability, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(sure / (1 - sure))


def calibrate(spark: SparkSession, model: PipelineModel) -> tuple[float, float]:
    """Slope and intercept that turn log odds of predictions into those of being right, from held-out paragraphs."""
    rows = [(f, sentence.format(name)) for f, names in NAMES.items() for name in names for sentence in HELD_OUT_SENTENCES]
    rows += [(f, f"By the authors of this work. {text[len(text) // 4 :]} Thank you for reading.") for f, texts in TEXTS.items() for text in texts]
    rows += [(UNKNOWN, line) for line in HELD_OUT_MENTIONS]
    judged = model.transform(spark.createDataFrame(rows, "family string, line string"))
    judged = judged.select(log_odds(F.array_max(vector_to_array("probability"))).alias("odds"), (F.col("prediction") == F.col("label")).alias("right"))
    # Each paragraph counts a little as its opposite too, so that few errors do not make the odds endless.
    both = F.array(*(F.struct(F.lit(v).alias("label"), F.when(F.col("right") == bool(v), 1.0).otherwise(1 / len(rows)).alias("weight")) for v in (0.0, 1.0)))
    points = judged.select("odds", F.explode(both).alias("p")).select("odds", "p.*")
    points = VectorAssembler(inputCols=["odds"], outputCol="features").transform(points)
    fitted = LogisticRegression(weightCol="weight", regParam=0.001).fit(points)
    return float(fitted.coefficients[0]), float(fitted.intercept)


def train(spark: SparkSession) -> PipelineModel:
    """The classifier, fitted on licences named in sentences, on their texts and parts of these, and on other sentences."""
    labelled = [(family, sentence.format(name)) for family, names in NAMES.items() for name in names for sentence in SENTENCES]
    for family, texts in TEXTS.items():
        for text in texts:
            labelled += [(family, part) for part in (text, text[len(text) // 3 :], text[: len(text) * 4 // 5]) for _ in range(2)]
    labelled += [(UNKNOWN, line) for line in MENTIONS for _ in range(3)]
    rows = spark.createDataFrame(labelled, "family string, line string")
    # Words that occur in no notice say nothing about the family.
    return Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="line", outputCol="one", pattern=r"[^\p{L}\p{N}]+"),
        NGram(inputCol="one", outputCol="two", n=2),
        CountVectorizer(inputCol="one", outputCol="one_tf", binary=True),
        CountVectorizer(inputCol="two", outputCol="two_tf", binary=True),
        VectorAssembler(inputCols=["one_tf", "two_tf"], outputCol="features"),
        LogisticRegression(regParam=0.003, maxIter=60, family="multinomial"),
    ]).fit(rows)


def find_licences(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_probability: float = 0.5, least_wording: float = 0.5,
) -> DataFrame:
    """(key, line_no, family, probability, wording) for every paragraph that mentions licensing or has the wording of a notice.

    ``line_no`` is the paragraph's first line, from 0. ``family`` is unknown
    when the classifier is not sure or when the paragraph has
    less than ``least_wording`` of the word pairs of every notice of the
    predicted family. Null and empty texts have no lines. Rows with repeated or
    null keys are searched one by one; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    model = train(spark)
    labels = model.stages[0].labels
    slope, intercept = calibrate(spark, model)
    may_match = cue(least_wording)
    lines = (
        docs.where(F.col(text).rlike(may_match)).select(F.col(key).alias("key"), F.explode(paragraphs(F.col(text))).alias("line"))
        .select("key", F.substring_index("line", "\v", 1).cast("int").alias("line_no"), F.expr("substring(line, instr(line, '\v') + 1)").alias("line"))
        .where(F.col("line").rlike(may_match))
    )
    # A paragraph is classified once, however many documents carry it.
    distinct = lines.select("line").distinct().withColumn("family", F.lit(UNKNOWN))
    chance = vector_to_array("probability")
    best = F.array_max(chance)
    right = 1 / (1 + F.exp(-(slope * log_odds(best) + intercept)))
    guessed = model.transform(distinct).select(
        "line", F.element_at(F.array(*map(F.lit, labels)), F.array_position(chance, best).cast("int")).alias("guess"), right.alias("probability")
    )
    notices = spark.createDataFrame(templates(), "family string, notice string")
    notices = notices.select(F.struct("family", pairs(words(F.col("notice"))).alias("pairs")).alias("n")).agg(F.collect_list("n").alias("notices"))
    own = pairs(words(F.col("line")))
    shares = F.transform("notices", lambda n: F.struct((F.size(F.array_intersect(n.pairs, F.col("own"))) / F.size(n.pairs)).alias("share"), n.family.alias("family")))
    judged = (
        guessed.withColumn("own", own).crossJoin(F.broadcast(notices)).select("line", "guess", "probability", shares.alias("shares"))
        .withColumn("wording", F.coalesce(F.array_max(F.filter("shares", lambda s: s.family == F.col("guess")))["share"], F.lit(0.0)))
        .where(F.col("line").rlike(MENTION) | (F.array_max("shares")["share"] >= least_wording))
        .select(
            "line", "probability", "wording",
            F.when((F.col("probability") >= least_probability) & (F.col("wording") >= least_wording), F.col("guess"))
            .otherwise(UNKNOWN).alias("family"),
        )
    )
    return lines.join(judged, "line").select(F.col("key").alias(key), "line_no", "family", "probability", "wording")
