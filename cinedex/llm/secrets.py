"""Secret scans: fixed patterns, and Markov models of random strings against identifiers.

Only DataFrame functions run here. Matches and their positions come from one
pattern replacement per kind: every match is put between two marker
characters, the text is split at the markers, and the lengths of the pieces
give the positions. An array that grows is copied at every step, so positions are
summed up within blocks of pieces and the blocks put together at the end.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.batches import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# Strings that the Markov models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,19}(?![A-Za-z0-9+/_=-])"
KINDS = ("assign", "access", "hex", "markov")

# Documents whose strings train the models; about as many are drawn from any table.
TRAINING_DOCS = 5_000
# Mean log-likelihood ratio per transition from which a string counts as random.
RANDOM_FROM = 2.8

# How many transitions from a character the priors of the two models count as.
_PRIOR_RANDOM, _PRIOR_ORDINARY = 200, 5
# Pieces of text whose positions are summed up together; an even number.
_BLOCK = 256

_MARK = "\x01"
_SYMBOLS = string.ascii_letters + string.digits
_SIZE = len(_SYMBOLS) + 1  # everything else shares code 0
_SPAN = "array<struct<start:int,stop:int,found:string>>"


def _let(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at all leftmost, non-overlapping matches; every second piece is a match."""
    return F.split(F.regexp_replace(text, F.lit(f"({pattern})"), F.lit(f"{_MARK}$1{_MARK}")), _MARK, -1)


def pattern_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches with their code point offsets."""
    none = F.array().cast(_SPAN)

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.char_length(piece)
        span = F.struct(state["at"].alias("start"), end.alias("stop"), piece.alias("found"))
        spans = F.when(state["inside"], F.array_append(state["spans"], span)).otherwise(
            state["spans"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        spans.cast(_SPAN).alias("spans"))

    def located(pieces: Column) -> Column:
        def block(state: Column, first: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), F.lit(False).alias("inside"), none.alias("spans"))
            return _let(F.aggregate(F.slice(pieces, first, F.lit(_BLOCK)), begin, step), lambda done: F.struct(
                done["at"].alias("at"),
                F.array_append(state["blocks"], done["spans"]).cast(f"array<{_SPAN}>").alias("blocks")))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
        blocks = F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(_BLOCK)), begin, block)["blocks"]
        return F.when(F.size(pieces) > 1, F.flatten(blocks)).otherwise(none)

    return _let(_pieces(text, pattern), located)


def replace_matches(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new`` of each match in its place."""
    return _let(_pieces(text, pattern), lambda pieces: F.when(F.size(pieces) > 1, F.array_join(F.transform(
        pieces, lambda piece, i: F.when(i % 2 == 1, new(piece)).otherwise(piece)), "")).otherwise(
        F.get(pieces, F.lit(0))))


def replace_base(text: Column, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new`` of each secret that the fixed patterns find."""
    text = replace_matches(text, ASSIGN, lambda s: F.when(_long_value(s), new(s)).otherwise(s))
    return replace_matches(replace_matches(text, ACCESS, new), HEX, new)


def _long_value(assigned: Column) -> Column:
    return F.char_length(F.regexp_extract(assigned, ASSIGN, 2)) >= 6


def base_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (doc, text) with the array columns assign, access and hex."""
    return docs.select(
        "*",
        F.filter(pattern_spans(F.col("text"), ASSIGN), lambda s: _long_value(s["found"])).alias("assign"),
        pattern_spans(F.col("text"), ACCESS).alias("access"),
        pattern_spans(F.col("text"), HEX).alias("hex"))


def _codes(text: Column) -> Column:
    """One small number per character; a string without lower-case letters counts as if in lower case."""
    text = F.when(text.rlike("[a-z]"), text).otherwise(F.lower(text))
    return F.transform(F.split(text, ""), lambda c: F.instr(F.lit(_SYMBOLS), c))


def _transitions(strings: DataFrame) -> dict[int, int]:
    """How often each pair of neighbouring characters occurs; at most 63 * 63 pairs."""
    codes = strings.select(_codes(F.col("string")).alias("codes"))
    pairs = codes.select(F.explode(F.zip_with(
        F.slice("codes", F.lit(1), F.size("codes") - 1), F.slice("codes", F.lit(2), F.size("codes")),
        lambda a, b: a * _SIZE + b)).alias("pair"))
    return {r["pair"]: r["count"] for r in pairs.groupBy("pair").count().collect()}


def _log_odds(random: dict[int, int], ordinary: dict[int, int]) -> list[float]:
    """Log-likelihood ratio of each transition, from how often it occurs in both kinds of strings.

    Transitions never seen are judged by what they lead to. Random strings lead to any character
    alike; ordinary ones to the characters they are mostly made of, or to the same one again.
    """
    everyone = range(_SIZE)
    into = [1 + sum(ordinary.get(a * _SIZE + b, 0) for a in everyone) for b in everyone]
    ratios = []
    for a in everyone:
        of_random = sum(random.get(a * _SIZE + b, 0) for b in everyone)
        of_ordinary = sum(ordinary.get(a * _SIZE + b, 0) for b in everyone)
        for b in everyone:
            likely = (random.get(a * _SIZE + b, 0) + _PRIOR_RANDOM / _SIZE) / (of_random + _PRIOR_RANDOM)
            prior = (into[b] / sum(into) + (a == b)) / 2
            usual = (ordinary.get(a * _SIZE + b, 0) + _PRIOR_ORDINARY * prior) / (of_ordinary + _PRIOR_ORDINARY)
            ratios.append(round(math.log(likely / usual), 4))
    return ratios


def train_ratios(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> list[float]:
    """Log-likelihood ratio of every character transition, random against ordinary.

    Labelled samples come from about ``training_docs`` documents, chosen by a
    hash: access keys, hex strings and assigned values are random, and other strings of
    eight characters or more, but shorter than those to be judged, are ordinary identifiers.
    """
    every = max(1, docs.count() // training_docs)
    chosen = docs.where(F.pmod(F.xxhash64("doc", F.lit(11)), F.lit(every)) == 0)
    values = F.transform("assign", lambda s: F.regexp_extract(s["found"], ASSIGN, 2))
    found = base_spans(chosen).select(F.explode(F.concat(
        values, F.transform(F.concat("access", "hex"), lambda s: s["found"]))).alias("string")).distinct()
    rest = replace_base(F.col("text"), lambda _: F.lit(" "))
    ordinary = chosen.select(F.explode(F.regexp_extract_all(
        rest, F.lit(ORDINARY), F.lit(0))).alias("string")).distinct()
    return _log_odds(_transitions(found), _transitions(ordinary))


def randomness(text: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per transition; above 0 is likelier random."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    codes = _codes(text)
    begin = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    total = F.aggregate(codes, begin, lambda s, c: F.struct(
        c.alias("last"),
        F.when(s["last"] < 0, s["sum"]).otherwise(
            s["sum"] + F.element_at(table, s["last"] * _SIZE + c + 1)).alias("sum")))["sum"]
    return total / F.greatest(F.char_length(text) - 1, F.lit(1))


def find_secrets(docs: DataFrame, training_docs: int = TRAINING_DOCS,
                 random_from: float = RANDOM_FROM) -> DataFrame:
    """Every secret of every document.

    Returns one row per document: doc (the whole input row), text (missing as
    empty) and the arrays assign, access, hex and markov of (start, stop,
    found), in code points with the end exclusive. markov holds the strings of
    20 or more characters that look random, outside all other spans. An empty
    table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.struct("*").alias("doc"),
        F.when(text.contains(_MARK), F.translate(text, _MARK, "\x02")).otherwise(text).alias("text"))
    ratios = train_ratios(texts, training_docs)
    rest = replace_base(F.col("text"), lambda s: F.repeat(F.lit(" "), F.char_length(s)))
    return base_spans(texts).withColumn("markov", F.filter(
        pattern_spans(rest, TOKEN), lambda t: randomness(t["found"], ratios) >= random_from))


def _listed(kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans, by start and then by kind."""
    def entries(order: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["stop"].alias("stop"),
            F.lit(kind).alias("kind")))

    spans = F.array_sort(F.concat(*[entries(i, k) for i, k in enumerate(kinds)]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact(docs: DataFrame, training_docs: int = TRAINING_DOCS, random_from: float = RANDOM_FROM) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; all rows stay."""
    ratios = train_ratios(docs.select(F.struct("*").alias("doc"), F.translate(
        F.coalesce("text", F.lit("")), _MARK, "\x02").alias("text")), training_docs)
    # The marker itself is written otherwise meanwhile.
    text = F.replace(F.replace("text", F.lit("\x02"), F.lit("\x02\x03")), F.lit(_MARK), F.lit("\x02\x04"))
    text = replace_base(text, lambda _: F.lit("[secret]"))
    text = replace_matches(text, TOKEN, lambda s: F.when(
        randomness(s, ratios) >= random_from, F.lit("[secret]")).otherwise(s))
    text = F.replace(F.replace(text, F.lit("\x02\x04"), F.lit(_MARK)), F.lit("\x02\x03"), F.lit("\x02"))
    return docs.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, counted and listed by kind and position."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc.doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(KINDS[:3]), 256).alias("base_sha256"),
        _listed(KINDS).alias("spans"))
