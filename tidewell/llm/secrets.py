"""Secrets in texts: known formats, and strings that look random.

Known formats are found by regular expressions. Other secrets are told from
ordinary identifiers by two first-order Markov models of characters: one of
random strings, one of identifiers. A string is reported where the first
explains some stretch of it better by a clear margin, so that an ordinary
beginning hides nothing. Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "random"]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
JOINTS = "_-/+"
# A whole run of the alphabet, as long as an assigned value must be; the models decide on all of them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,}"
# Report a string if it is e^14, about a million, times as likely to be random: secrets are that rare among words.
EVIDENCE = 14.0
SAMPLE_TEXTS = 400
# A character that was seen only a few times is followed much as characters are on the whole.
SMOOTHING = 5.0


def _transitions(text: Column) -> Column:
    """The numbers of a string's neighbouring character pairs within the alphabet."""
    places = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    # As the only element of an array, the places are worked out once and not for every pair.
    return F.flatten(F.transform(F.array(places), lambda own: F.zip_with(
        F.slice(own, 1, F.size(own) - 1), F.slice(own, 2, F.size(own) - 1), lambda first, second: first * len(ALPHABET) + second)))


def character_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, random against ordinary.

    `samples` has `text`, strings over ALPHABET, and the label `random`
    (boolean). Strings of fewer than two characters teach nothing; without
    samples of a label, its model is even.
    """
    pairs = samples.where(f"text rlike '^[{ALPHABET}]{{2,}}$' and random is not null").select("random", F.explode(_transitions(F.col("text"))).alias("pair"))
    counts = {True: Counter(), False: Counter()}
    for row in pairs.groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] = row["count"]
    width, ratios = len(ALPHABET), [0.0] * len(ALPHABET) ** 2
    for label, sign in ((True, 1), (False, -1)):
        single = [0.5 + sum(counts[label][first * width + second] for first in range(width)) for second in range(width)]
        single = [n / sum(single) for n in single]
        for first in range(width):
            row = [counts[label][first * width + second] + SMOOTHING * single[second] for second in range(width)]
            for second, n in enumerate(row):
                ratios[first * width + second] += sign * math.log(n / sum(row))
    return ratios


def samples_from(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Labelled strings: random ones from a hash function, ordinary ones from the documents.

    At most `texts` documents, chosen by the hash of their doc_id, lend their
    words: joined by each of JOINTS, in capitals, and in camel case. Numbers of
    any digits, rows of one character and the alphabet itself are ordinary too.
    """
    ids = docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    gaps = "[ .,]+"
    styles = F.array(*(F.regexp_replace("text", gaps, joint) for joint in JOINTS), F.regexp_replace(F.upper("text"), gaps, "_"), F.regexp_replace(F.initcap("text"), gaps, ""))
    words = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select(F.explode(styles).alias("text")).select(
        F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]+(?:[_+/-][A-Za-z]+){0,2}|[0-9]+"), F.lit(0))).alias("text"))
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    random = docs.sparkSession.range(texts).select(F.explode(F.array(F.rtrim(F.base64(digest), F.lit("=")), F.lower(F.hex(digest)))).alias("text"))
    number = F.conv(F.left(F.hex(digest), F.lit(16)), 16, 10)
    numbers = docs.sparkSession.range(texts).select(F.explode(F.array(number, *(
        F.regexp_replace(number, "^(....)(..)(..)", f"$1{joint}$2{joint}$3{joint}") for joint in JOINTS))).alias("text"))
    rows = docs.sparkSession.range(1).select(F.explode(F.concat(
        F.array(*(F.lit(c * 200) for c in ALPHABET)), F.array_repeat(F.lit(ALPHABET), 50))).alias("text"))
    ordinary = words.unionByName(numbers).unionByName(rows)
    return ordinary.withColumn("random", F.lit(False)).unionByName(random.withColumn("random", F.lit(True)))


def _randomness(text: Column, ratios: list[float]) -> Column:
    """How much better the random model explains a string's most random stretch, as a log-likelihood ratio."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(0.0).alias("here"), F.lit(0.0).alias("best"))

    def longer(state: Column, pair: Column) -> Column:
        # The best stretch up to here begins anew wherever what came before speaks against it.
        here = F.greatest(F.lit(0.0), state["here"] + F.get(table, pair))
        return F.struct(here.alias("here"), F.greatest(state["best"], here).alias("best"))

    return F.aggregate(_transitions(text), start, longer, lambda state: state["best"])


def _with_spans(rows: DataFrame, kind: int, pattern: str, keep: Callable[[Column], Column]) -> DataFrame:
    """Adds `spans_<kind>`: where the pattern's matches stand, leftmost first and without overlap.

    Positions are code points. They follow from the lengths of the matches and
    of what lies between them, which is cut out only where there is a match.
    """
    found, between = F.col(f"found_{kind}"), F.col(f"between_{kind}")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(state: Column, i: Column) -> Column:
        start = state["end"] + F.char_length(F.get(between, i))
        end = start + F.char_length(F.get(found, i))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("end"), F.when(keep(F.get(found, i)), F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return (rows.withColumn(f"found_{kind}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
            .withColumn(f"between_{kind}", F.when(F.size(found) > 0, F.split("text", pattern, -1)))
            .withColumn(f"spans_{kind}", F.when(F.size(found) > 0, F.aggregate(
                F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("end"), none.alias("spans")), step,
                lambda state: state["spans"])).otherwise(none)))


def scanned(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Every row of `docs` as `row`, its `text` (null: empty) and the `secrets` in it.

    `secrets` is an array of (start, kind, end) in code points, the end
    exclusive, ordered by start and kind; `kind` numbers KINDS. Of the known
    formats, `assign` needs a value of 8 characters. Random strings are
    reported only where no known format stands. `ratios` is what
    `character_model` returns. Texts that are null, empty or very long, and
    columns of any name, are all allowed.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = _with_spans(rows, 0, ASSIGN, lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= 8)
    rows = _with_spans(rows, 1, ACCESS, lambda m: F.lit(True))
    rows = _with_spans(rows, 2, HEX, lambda m: F.lit(True))
    rows = _with_spans(rows, 3, CANDIDATE, lambda m: _randomness(m, ratios) >= EVIDENCE)
    known = F.concat("spans_0", "spans_1", "spans_2")
    added = F.filter("spans_3", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return rows.select("row", "text", F.array_sort(F.concat(known, added)).alias("secrets"))


def redacted(found: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The scanned rows with each secret, or run of overlapping ones, replaced by `mask`."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def step(state: Column, span: Column) -> Column:
        clear = F.substring("text", state["end"] + 1, span["start"] - state["end"])
        return F.struct(F.when(span["start"] < state["end"], state["text"])
                        .otherwise(F.concat(state["text"], clear, F.lit(mask))).alias("text"),
                        F.greatest(span["end"], state["end"]).alias("end"))

    text = F.when(F.size("secrets") == 0, F.col("row.text")).otherwise(F.aggregate("secrets", start, step, lambda state: F.concat(
        state["text"], F.substring("text", state["end"] + 1, F.char_length("text")))))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
