"""Find secrets in texts: fixed patterns, and character Markov models for other random strings.

Three patterns find assignments, access keys and long hexadecimal numbers. Other
long tokens are scored by two first-order Markov chains over characters, one
learnt from random strings and one from ordinary identifiers; the ratio of the two
likelihoods decides. Everything is a column expression, and only the table of
letter pairs reaches the driver.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
#: A whole token of 20 characters or more; shorter random strings look too much like names.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WORD = r"[A-Za-z]{2,}"
#: Numbers that end some of the identifiers made for training.
NUMBERS = ("", "", "", "2", "v2", "_id_1", "64", "2024")
#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "random")
LETTERS = string.ascii_letters + string.digits + "+/_=-"
_SIZE = len(LETTERS) + 1


def _spans(text: Column, pattern: str, kind: int, keep) -> Column:
    """Array of (start, kind, end) of the matches that `keep` accepts, in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.coalesce(keep(piece["match"]), F.lit(False)),
                                                F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(pieces, first, add, lambda state: state["spans"])).otherwise(none)


def _pair(token: Column, at: Column) -> Column:
    """Number of the letter pair at a position of a token, counted from 1."""
    number = lambda place: F.instr(F.lit(LETTERS), F.substring(token, place, F.lit(1)))
    return number(at) * _SIZE + number(at + 1) + 1


def fit_letter_pairs(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every letter pair, from samples (token, random boolean).

    Counts start at one half, so unseen pairs and missing samples stay neutral.
    """
    pairs = (samples.where(F.char_length("token") > 1)
             .select("random", "token", F.explode(F.sequence(F.lit(1), F.char_length("token") - 1)).alias("at"))
             .groupBy("random", _pair(F.col("token"), F.col("at")).alias("pair")).count().collect())
    counts = {label: [0.5] * (_SIZE * _SIZE) for label in (True, False)}
    for row in pairs:
        counts[row["random"]][row["pair"] - 1] += row["count"]
    ratio = []
    for first in range(_SIZE):
        rows = {label: counts[label][first * _SIZE:(first + 1) * _SIZE] for label in counts}
        ratio += [math.log(a / sum(rows[True])) - math.log(b / sum(rows[False])) for a, b in zip(rows[True], rows[False])]
    return ratio


def labelled_tokens(docs: DataFrame, text_col: str = "text", most_docs: int = 5000) -> DataFrame:
    """(token, random) from about `most_docs` documents.

    Random strings are digests of the documents in base 64 and base 36, and what
    the fixed patterns find. Ordinary ones are three neighbouring words joined as
    program code joins them (my_three_words, MyThreeWords, my-three-words or
    /my/three/words), some with a number at the end.
    """
    share = most_docs / max(docs.count(), 1)
    chosen = (docs.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) < share * (1 << 30))
              .select(F.col(text_col).alias("text"), F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)).alias("words")))
    digest = F.sha2("text", 256)
    short = F.concat(*(F.lower(F.conv(F.substring(digest, at, 12), 16, 36)) for at in (1, 13, 25)))
    random = F.concat(F.array(F.regexp_replace(F.base64(F.unhex(digest)), "=", ""), short),
                      F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)))

    def joined(at: Column) -> Column:
        three = F.slice("words", at * 3 + 1, 3)
        camel = F.array_join(F.transform(three, F.initcap), "")
        styles = F.array(F.lower(F.array_join(three, "_")), F.upper(F.array_join(three, "_")), camel,
                         F.array_join(three, "-"), F.concat(F.lit("/"), F.array_join(three, "/")))
        pick = lambda some, number: F.get(some, (number % F.size(some)).cast("int"))
        return F.concat(pick(styles, at), pick(F.array(*map(F.lit, NUMBERS)), F.floor(at / 5)))
    names = F.transform(F.sequence(F.lit(0), F.floor(F.size("words") / 3).cast("int") - 1), joined)
    return (chosen.select(F.explode(random).alias("token"), F.lit(True).alias("random"))
            .union(chosen.where(F.size("words") >= 3).select(F.explode(names), F.lit(False))))


def find_secrets(docs: DataFrame, ratio: list[float], id_col: str = "doc_id", text_col: str = "text",
                 least: float = 1.25) -> DataFrame:
    """(id, spans) for every row of `docs`: spans (start, kind, end) sorted by start, then kind.

    `kind` is a position in KINDS; positions count code points, the end is
    exclusive. Assignments need a value of 12 characters or more, access keys 18
    characters, hexadecimal numbers 16. A random string needs a log-likelihood
    ratio of `least` for each pair of letters and touches no other span. Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    fixed = F.concat(
        _spans(text, ASSIGN, 0, lambda match: F.char_length(F.regexp_extract(match, ASSIGN, 2)) >= 12),
        _spans(text, ACCESS, 1, lambda match: F.char_length(match) >= 18),
        _spans(text, HEX, 2, lambda match: match.isNotNull()))
    table = F.array(*map(F.lit, ratio))

    def unlike_words(token: Column) -> Column:
        steps = F.sequence(F.lit(1), F.char_length(token) - 1)
        return F.aggregate(steps, F.lit(0.0), lambda total, at: total + F.element_at(table, _pair(token, at))) >= least * F.size(steps)
    free = lambda span: ~F.exists("fixed", lambda one: (one["start"] < span["end"]) & (span["start"] < one["end"]))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .withColumn("fixed", fixed)
            .withColumn("random", _spans(text, TOKEN, 3, unlike_words))
            .select("id", F.array_sort(F.concat("fixed", F.filter("random", free))).alias("spans")))


def span_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.element_at(kinds, span["kind"] + 1), span["start"].cast("string"), span["end"].cast("string"))), ",")
