"""Quality filtering by weak supervision: rules vote or abstain, and a model weighs them.

Every rule votes that a document is good (1) or bad (-1), or abstains (0).  No rule is trusted
by itself, and no two rules read the same evidence.  Documents are good or bad in one of several ways:
for each rule there is a kind of bad document that this rule usually finds.  Expectation-maximisation
over the votes of the whole corpus estimates how common each kind is and how every rule votes on it, and
gives each document one probability to be good.  Labelled documents, where there are any, count as what
their label says.  Documents with equal votes get equal probabilities, so the model is fitted on the
counts of the distinct vote patterns; their number depends on the rules alone.

Uncivil words differ by language and vary in their endings.  Their beginnings are learned for each
language from documents labelled as toxic or not: those that far more toxic documents hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.frames import land, read_table
from streamtally.llm.words import mix, window_hashes, word_slices

REPEAT_WINDOW = 5
KEEP_PROBABILITY = 0.5
# Chances of a bad vote, none and a good vote that the estimates start from and are held to ...
GOOD_VOTES = [0.002, 0.098, 0.9]  # ... for a rule on good documents, and on kinds of bad ones that other rules find
BAD_VOTES = [0.9, 0.05, 0.05]  # ... for a rule on the kind of bad documents that it finds itself
PRIOR_DOCUMENTS = 10  # weight of these chances, in documents

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_rude"]

LABELLED_DOCUMENTS = 2_000  # toxic documents of a language that its beginnings are learned from, at most; as many others
BEGINNING_LENGTHS = range(3, 9)
LEAST_RATIO = 3.0  # a learned beginning is in so many times more of the toxic documents
LEAST_SURPRISE = 14.0  # ... and chance alone would bring that with a probability under exp(-14)
_WORD = re.compile(r"[^\W\d_]+")


def _vote(bad: str, good: str) -> Column:
    return F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).cast("byte")


# Votes for bad and for good by name, from shares per word, line or letter.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "capitals": ("n_upper > 0.5 * n_letters", "n_upper < 0.2 * n_letters"),
    "repeated_words": ("n_repeat_words > 0.2 * n_words", "n_repeat_words < 0.05 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.5 * n_lines", "n_dup_lines <= 0.2 * n_lines"),
    "uncivil_words": ("n_rude > 2 or n_rude > 1 and n_rude > 0.02 * n_words", "n_rude < 2"),
    "word_length": ("word_chars > 12 * n_words or word_chars < 3 * n_words", "word_chars between 4 * n_words and 9 * n_words"),
}


def learn_beginnings(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """Word beginnings of each language that mark toxic documents.

    ``labels`` has an id and a boolean, true for toxic documents.  Of every language, a hashed sample of
    about ``LABELLED_DOCUMENTS`` toxic and as many other documents is read.  A language without enough
    toxic documents to tell is left out; a null language counts as an empty name.
    """
    names = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{lang_col}`"), F.lit("")).alias("lang"))
    labelled = names.join(labels.toDF("id", "toxic").dropna().groupBy("id").agg(F.max("toxic").alias("toxic")), "id")
    labelled = land(labelled, "labelled")
    sizes = labelled.groupBy("lang", "toxic").agg(F.count("*").alias("n"))  # two rows for each language
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.join(F.broadcast(sizes), ["lang", "toxic"]).where(place * F.col("n") < LABELLED_DOCUMENTS).select("id", "toxic").distinct()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{lang_col}`"), F.lit("")).alias("lang"), F.col(f"`{text_col}`").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):  # bounds the beginnings held at a time
                found: dict[tuple[str, bool], Counter] = {}
                for lang, text, toxic in zip(*(column.slice(first, 256).to_pylist() for column in batch.columns), strict=True):
                    words = set(_WORD.findall((text or "").lower()))
                    starts = {w[:n] for w in words for n in BEGINNING_LENGTHS if len(w) >= n}
                    found.setdefault((lang, toxic), Counter()).update(starts | {""})  # the empty one counts documents
                for (lang, toxic), counts in found.items():
                    held, none = pa.array(counts.values(), pa.int64()), pa.array(np.zeros(len(counts), dtype=np.int64))
                    columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.string()), *((held, none) if toxic else (none, held))]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "start", "toxic", "other"])

    held = texts.join(F.broadcast(sample), "id").select("lang", "text", "toxic").mapInArrow(count, "lang string, start string, toxic long, other long")
    held = land(held.groupBy("lang", "start").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "beginnings")
    totals = held.where("start = ''").selectExpr("lang", "toxic as all_toxic", "other as all_other")
    telling = (
        held.where("start != '' and toxic > 0").join(F.broadcast(totals), "lang")
        .withColumn("expected", F.expr("(toxic + other) * all_toxic / (all_toxic + all_other)"))
        .where(f"toxic * all_other >= {LEAST_RATIO} * all_toxic * (other + 2 * sqrt(other) + 1)")
        .where(f"toxic > expected and toxic * ln(toxic / expected) - toxic + expected >= {LEAST_SURPRISE}")
    )
    by_lang: dict[str, dict[str, int]] = {}
    for row in telling.select("lang", "start", "toxic").collect():  # from a sample of bounded size
        by_lang.setdefault(row["lang"], {})[row["start"]] = row["toxic"]
    return {lang: _shortest(found) for lang, found in by_lang.items()}


def _shortest(found: dict[str, int]) -> list[str]:
    """Beginnings without those that a shorter one covers; one that nearly always goes on alike is taken longer."""
    vague = {start[:-1] for start, n in found.items() if n >= 0.9 * found.get(start[:-1], np.inf)}
    chosen: list[str] = []
    for start in sorted(found.keys() - vague, key=lambda s: (len(s), s)):
        if not start.startswith(tuple(chosen)):
            chosen.append(start)
    return chosen


def measure(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    lang_col: str | None = None, beginnings: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Counts that the rules use, one row for each document: ``doc_id`` and ``MEASURES``, all long.

    Words are runs of characters other than ASCII white space.  ``word_chars`` are code points in
    words; ``n_symbols`` characters of ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an
    earlier line, of ``n_lines`` with a word; ``n_repeat_words`` words inside windows of five words
    that occur at least twice in the text; ``n_upper`` of ``n_letters`` ASCII letters;
    ``n_rude`` words that begin as one of ``beginnings`` of the document's language, the empty one without ``lang_col``.  Null and empty texts have zeros.
    """
    symbols = np.zeros(256, dtype=np.int64)
    symbols[[*b"#*$%&|<>"]] = 1
    upper, letters = np.zeros(256, dtype=np.int64), np.zeros(256, dtype=np.int64)
    upper[[*range(65, 91)]] = letters[[*range(65, 91), *range(97, 123)]] = 1
    points = np.ones(256, dtype=np.int64)
    points[0x80:0xC0] = 0  # later bytes of a character
    learned = {lang: tuple(starts) for lang, starts in (beginnings or {}).items()}

    def totals(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[ends] - sums[starts]

    def repeated(words) -> np.ndarray:
        """Words of each row inside repeated windows."""
        first, hashes = window_hashes(words, REPEAT_WINDOW)
        rows = words.rows()
        own = mix(hashes ^ mix(rows[first].astype(np.uint64)))
        _, inverse, counts = np.unique(own, return_inverse=True, return_counts=True)
        twice = first[counts[inverse] > 1]
        change = np.zeros(len(rows) + 1, dtype=np.int64)
        np.add.at(change, twice, 1)
        np.add.at(change, twice + REPEAT_WINDOW, -1)
        return np.bincount(rows[np.cumsum(change[:-1]) > 0], minlength=words.n_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in MEASURES}
            for words in word_slices(batch.column(1)):
                chars = totals(points[words.data], words.starts, words.ends)
                marks = totals(symbols[words.data], words.starts, words.ends)
                rows = words.rows()
                add = lambda name, values: columns[name].append(np.asarray(values).astype(np.int64))
                per_row = lambda values: np.bincount(rows, weights=values, minlength=words.n_rows)
                add("n_words", words.counts)
                add("word_chars", per_row(chars))
                add("n_symbols", per_row(marks))
                add("n_upper", per_row(totals(upper[words.data], words.starts, words.ends)))
                add("n_letters", per_row(totals(letters[words.data], words.starts, words.ends)))
                add("n_repeat_words", repeated(words))
                lines, copies, rude = [], [], []
                for text, lang in zip(*(batch.column(c).slice(words.first_row, words.n_rows).to_pylist() for c in (1, 2)), strict=True):
                    data, starts = (text or "").encode(), learned.get(lang)
                    filled = [line for line in data.split(b"\n") if line.strip()]
                    lines.append(len(filled))
                    copies.append(len(filled) - len(set(filled)))
                    rude.append(sum(w.startswith(starts) for w in _WORD.findall(text.lower())) if starts and text else 0)
                add("n_lines", lines)
                add("n_dup_lines", copies)
                add("n_rude", rude)
            values = [pa.array(np.concatenate(columns[name]) if columns[name] else [], pa.int64()) for name in MEASURES]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], names=["doc_id", *MEASURES])

    lang = F.coalesce(F.col(f"`{lang_col}`"), F.lit("")) if lang_col else F.lit("")
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"), lang.alias("lang"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in MEASURES))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Probability that documents with each vote pattern are good.

    ``patterns`` has a row of votes (-1, 0, 1) for each distinct pattern and label, ``counts`` its documents
    and ``known`` their label: 1 for good, 0 for bad, -1 for none.  Kind 0 holds good documents, kind n the bad
    ones that rule n usually finds; labels only exclude kinds while the model is fitted.
    """
    n_rules = patterns.shape[1]
    expected = np.tile(GOOD_VOTES, (n_rules + 1, n_rules, 1))
    expected[np.arange(1, n_rules + 1), np.arange(n_rules)] = BAD_VOTES
    votes = (patterns[:, :, None] == np.array([-1, 0, 1])).astype(float)
    possible = np.ones((len(patterns), n_rules + 1))
    possible[known == 1, 1:] = possible[known == 0, 0] = 0
    chance, shares, before = expected, np.array([0.8] + [0.2 / n_rules] * n_rules), 0.0
    for _ in range(rounds):
        log = np.log(shares) + np.einsum("prv,krv->pk", votes, np.log(chance))
        kinds = np.exp(log - log.max(axis=1, keepdims=True))
        held = np.maximum(kinds, 1e-300) * possible
        held /= held.sum(axis=1, keepdims=True)
        if np.abs(held - before).max() < 1e-9:
            break
        before, weight = held, held * counts[:, None]
        shares = (weight.sum(axis=0) + 1) / (counts.sum() + n_rules + 1)
        chance = np.einsum("pk,prv->krv", weight, votes) + PRIOR_DOCUMENTS * expected
        chance /= chance.sum(axis=2, keepdims=True)
    return kinds[:, 0] / kinds.sum(axis=1)


def judge(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``quality double``, the probability that a document is good, to measured documents.

    ``labels`` has an id and a boolean, true for good documents; one that has both labels counts as bad.
    Without labelled documents, a fault that many documents share may pass for normal.  Documents with equal votes
    get equal results, labelled or not.  An empty table stays empty.
    """
    spark = measures.sparkSession
    voted = measures.withColumn("votes", F.array(*(_vote(*rule) for rule in RULES.values())))
    good = labels.toDF("doc_id", "good").dropna().groupBy("doc_id").agg(F.min("good").alias("good"))
    patterns = voted.select("doc_id", "votes").join(good, "doc_id", "left").groupBy("votes", F.expr("coalesce(int(good), -1)").alias("known"))
    found = patterns.agg(F.count("*").alias("n")).collect()  # at most three to the power of the number of rules, for each label
    good = fit_votes(*(np.array([r[c] for r in found]) for c in ("votes", "n", "known"))) if found else []
    model = {tuple(r["votes"]): float(g) for r, g in zip(found, good, strict=True)}
    model = spark.createDataFrame([(list(votes), g) for votes, g in model.items()], "votes array<byte>, quality double")
    return voted.join(F.broadcast(model), "votes").drop("votes")


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures, base rules and verdict of every document.

    A document fails the base rules if it has fewer than ten words or if over a fifth of them lie in
    repeated windows.  ``kept`` is false for those, and otherwise tells whether the document is more
    likely good than bad.
    """
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    beginnings = learn_beginnings(docs, labels.selectExpr("doc_id", "toxic = 1"))
    measures = land(measure(docs, lang_col="lang", beginnings=beginnings), "measures")
    judged = judge(measures, labels.selectExpr("doc_id", "quality = 1 and toxic = 0"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= KEEP_PROBABILITY)).alias("kept"), "quality",
    )
