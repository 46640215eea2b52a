"""Credentials in texts: three fixed patterns, and strings that look random to a Markov model.

Texts are scanned in built-in expressions. Two first-order character models, one of random keys
and one of ordinary identifiers, score a token by the mean log-likelihood ratio of its character
steps.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
# Kind, pattern, group that holds the secret, and its least length in characters.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
RANDOM_KIND = "random"
# Ordinary words come from the first characters of about this many texts, chosen by a hash.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_CHARACTERS = 300

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
# What keys are written in: base64 and its form for URLs, letters and digits of one or both cases, hex.
_KEY_ALPHABETS = [
    ascii_uppercase + ascii_lowercase + digits + "+/",
    ascii_uppercase + ascii_lowercase + digits + "-_",
    ascii_uppercase + ascii_lowercase + digits,
    ascii_uppercase + ascii_lowercase,
    ascii_uppercase + digits,
    ascii_lowercase + digits,
    "ABCDEF" + digits,
    "abcdef" + digits,
]
_KEYS_EACH = 4_000
# Words and numbers that identifiers are often made of, for tables with few words of their own.
_COMMON_WORDS = """account address application archive available background buffer build cache category change client
    code column command config content control count create current customer data default delete description directory
    document error event example factory field file filter format function group handler height html http image index
    input international item json key language length library license local manager maximum message method minimum
    module name network number object option order output package page parameter password path position private process
    project property public query receive record reference register release request response result return schedule
    search section select server service session setting size source standard start status string system table target
    template text time title transaction type update upload url user value version view website width window xml 01 02 09 10 12
    15 24 31 100 256 1024 1999 2005 2018 2024 2025-03-11 v1 v2""".split()
_SHORT_WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{1,15}(?=[^A-Za-z0-9+/_=-])")
_KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM_KIND]
_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start, rank of the kind, end and secret of every match, in characters.

    The pieces between matches give the positions. All kinds but assignments are long tokens, and
    few texts have any, so the column `dense` spares most texts their patterns.
    """
    matches = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(seen: Column, match: Column) -> Column:
        begin = seen["at"] + match["gap"]
        end = begin + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(_KINDS.index(kind)).alias("rank"), end.alias("end"), match["value"].alias("value"))
        found = F.length(match["value"]) >= least
        return F.struct(end.alias("at"), F.when(found, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    likely = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")) if kind == "assign" else F.col("dense")
    return F.when(likely & text.rlike(pattern), F.aggregate(matches, start, step, lambda seen: seen["spans"])).otherwise(F.array().cast(_SPAN))


def _known_spans() -> Column:
    return F.array_sort(F.concat(*(_spans(F.col("text"), *p) for p in PATTERNS)))


def _apart(token: Column) -> Column:
    """Whether a span overlaps none of the column `base`."""
    return ~F.exists("base", lambda s: (s["start"] < token["end"]) & (token["start"] < s["end"]))


def _steps(token: Column) -> Column:
    """Each pair of neighbouring characters as one number below the square of the alphabet's size."""
    places = F.transform(F.split(token, ""), lambda c: F.call_function("locate", c, F.lit(_ALPHABET)))
    steps = F.length(token) - 1
    return F.zip_with(F.slice(places, 1, steps), F.slice(places, 2, steps), lambda a, b: a * (len(_ALPHABET) + 1) + b)


def _identifiers(words: list[str]) -> list[str]:
    """Every four neighbouring words as one long name, in the usual ways of writing one in turn."""
    names = []
    for k in range(0, len(words) - 3, 4):
        four = words[k : k + 4]
        capitals = "".join(w.capitalize() for w in four)
        ways = ["".join(four), "_".join(four), "-".join(four), "/".join(four), "_".join(four).upper(), "".join(four).upper(), capitals, four[0].upper() + capitals]
        names.append(ways[k // 4 % len(ways)])
    return [name for name in names if len(name) >= 16]


def _step_numbers(token: str) -> list[int]:
    """The same numbers as _steps()."""
    places = [_ALPHABET.find(c) + 1 for c in token]
    return [a * (len(_ALPHABET) + 1) + b for a, b in zip(places, places[1:], strict=False)]


def _log_shares(tokens: Iterable[list[int]]) -> list[float]:
    """The logarithm of each step's share among the steps from the same character, smoothed by one."""
    n = len(_ALPHABET) + 1
    counts = Counter(step for token in tokens for step in token)
    totals = [n + sum(counts[first * n + k] for k in range(n)) for first in range(n)]
    return [math.log((counts[step] + 1) / totals[step // n]) for step in range(n * n)]


def _best_cut(ordinary: list[float], keys: list[float]) -> float:
    """The score that tells both classes apart with the smallest sum of their shares of errors."""
    scores = sorted([(s, 1 / len(ordinary)) for s in ordinary] + [(s, -1 / len(keys)) for s in keys])
    errors, least, cut = 1.0, 1.0, scores[-1][0]
    for (score, share), (following, _) in zip(scores, scores[1:], strict=False):
        errors -= share
        if errors < least - 1e-12 and following > score:
            least, cut = errors, (score + following) / 2
    return cut


def train_step_weights(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, text_col: str = "text") -> list[float]:
    """What every character step adds to the score of a token, which is random from a sum of 0.

    Random strings are drawn from all alphabets that keys are written in. Ordinary ones are
    names made of neighbouring short words, which cannot be keys themselves, from the beginnings
    of about `sample_documents` different texts (or of all where there are fewer); rulers and
    alphabets written out count as ordinary too. Three quarters of both train the models, the
    rest sets the least mean log-likelihood ratio of a random token, which is taken off every
    step.
    """
    heads = docs.select(F.substring(F.col(text_col).cast("string"), 1, SAMPLE_CHARACTERS).alias("head"))
    share = min(1.0, sample_documents / max(heads.count(), 1))
    sample = heads.where(F.pmod(F.xxhash64("head"), F.lit(1_000_000)) < int(share * 1_000_000)).where("head IS NOT NULL").distinct()
    draw = random.Random(0)
    common = [draw.choice(_COMMON_WORDS) for _ in range(8_000)]
    names = _identifiers(common) + [name for row in sorted(sample.collect()) for name in _identifiers(_SHORT_WORD.findall(row["head"]))]
    keys = ["".join(draw.choices(letters, k=draw.randint(16, 48))) for letters in _KEY_ALPHABETS for _ in range(_KEYS_EACH)]
    draw.shuffle(names)
    ordinary, random_keys = ([_step_numbers(token) for token in tokens] for tokens in (names, keys))
    plain = [_step_numbers(c * 64) for c in _ALPHABET] + [_step_numbers(run) for run in (ascii_uppercase, ascii_lowercase, digits)]
    repeats = 1 + len(names) // 100
    unlike = _log_shares([token for k, token in enumerate(ordinary) if k % 4] + plain * repeats)
    like = _log_shares(token for k, token in enumerate(random_keys) if k % 4)
    weights = [a - b for a, b in zip(like, unlike, strict=True)]
    held_back = ([sum(weights[step] for step in token) / len(token) for token in tokens[::4]] for tokens in (ordinary, random_keys))
    cut = _best_cut(*held_back)
    return [weight - cut for weight in weights]


def find_secrets(docs: DataFrame, weights: list[float] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id and spans, an array of (start, kind, end, value).

    Positions count characters from 0, the end is exclusive, and spans are sorted by start and
    then by kind. The fixed patterns are matched leftmost and without overlaps, each kind for
    itself, and matches that are too short are dropped. Further tokens of 16 or more characters
    that overlap none of these count as random where the character models say so. Null and
    empty texts have no spans. Repeated rows are scanned one by one; other columns are ignored.

    `weights` are those of train_step_weights(); without them they are trained from `docs`.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("dense", F.col("text").rlike(TOKEN))
    weights = weights or train_step_weights(docs, text_col=text_col)
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    base = texts.select("id", "text", "dense", _known_spans().alias("base"))
    tokens = base.withColumn("tokens", _spans(F.col("text"), RANDOM_KIND, TOKEN, 0, 16))

    def looks_random(token: Column) -> Column:
        score = F.aggregate(_steps(token["value"]), F.lit(0.0), lambda a, k: a + table[k])
        return _apart(token) & (score >= 0)

    spans = F.when(F.size("tokens") == 0, F.col("base")).otherwise(F.array_sort(F.concat("base", F.filter("tokens", looks_random))))
    kinds = F.array(*map(F.lit, _KINDS))
    return tokens.select(
        F.col("id").alias(id_col),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kinds[s["rank"]].alias("kind"), s["end"].alias("end"), s["value"].alias("value"))).alias("spans"),
    )
