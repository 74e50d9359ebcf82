"""Document rates that bring a corpus to target shares of domains.

Documents belong to domains softly: a naive Bayes classifier, learned from a
labelled table, gives each document a probability per domain. Least squares
over non-negative rates, how often to use each document, then brings the
expected tokens of every domain to its target.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import carrying
from scrubline.llm.literals import array_literal
from scrubline.llm.samples import bounded_sample
from scrubline.llm.storage import stored
from scrubline.sources.tables import read_table

BUCKETS = 4096
"""Words are counted by hash in so many buckets."""
EVIDENCE_WORDS = 400
"""A longer text counts as so many words of evidence, which keeps long documents from being certain."""
TRAINING_DOCUMENTS = 20_000
ROUNDS, TOLERANCE = 25, 1e-4
DOMAINS = ("general", "noisy", "toxic")
REMAINS = {"noisy": 0.5, "toxic": 0.5}
"""What is to remain, by default, of the share of tokens that these domains have; the others take the rest.

Much less can only be reached by leaving out clean documents that the classifier is unsure of.
"""


def words_of(text: Column) -> Column:
    """White-space separated words; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def learn_domains(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log probabilities of the word buckets per domain, from ``labelled`` (text, domain).

    The last column holds the domains' log prior. At most one row per domain
    and bucket reaches the driver.
    """
    index = {domain: i for i, domain in enumerate(domains)}
    rows = labelled.where(F.col("domain").isin(domains)).select("domain", F.explode(words_of(F.col("text"))).alias("word"))
    counts = np.ones((len(domains), BUCKETS))
    for r in rows.groupBy("domain", _bucket(F.col("word")).alias("at")).count().collect():
        counts[index[r["domain"]], r["at"]] += r["count"]
    documents = np.ones(len(domains))
    for r in labelled.where(F.col("domain").isin(domains)).groupBy("domain").count().collect():
        documents[index[r["domain"]]] += r["count"]
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return np.column_stack([logs, np.log(documents / documents.sum())])


@carrying("text")
def posteriors(docs: DataFrame, logs: np.ndarray) -> DataFrame:
    """``docs`` with n_tokens (words) and p, the probability of every domain.

    Texts without words, null ones too, have the prior as p.
    """
    against = logs - logs[0]
    words = docs.withColumn("_at", F.transform(words_of(F.col("text")), _bucket)).withColumn("n_tokens", F.size("_at").cast("long"))
    scale = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest("n_tokens", F.lit(1)))
    scored = words.withColumns({f"_s{k}": _total(row) * scale + float(row[-1]) for k, row in enumerate(against)}).drop("_at")
    names = [f"_s{k}" for k in range(len(against))]
    top = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    odds = scored.withColumn("_odds", F.array(*[F.exp(F.col(n) - top) for n in names])).drop(*names)
    total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + x)
    return odds.withColumn("_sum", total).withColumn("p", F.transform("_odds", lambda x: x / F.col("_sum"))).drop("_odds", "_sum")


def _total(row: np.ndarray) -> Column:
    if not row[:-1].any():
        return F.lit(0.0)
    weights = array_literal([round(float(x), 6) for x in row[:-1]], "double")
    return F.aggregate("_at", F.lit(0.0), lambda sum_, at: sum_ + F.get(weights, at))


def _rate(steps: list[np.ndarray]) -> Column:
    """Rate after the given steps: each moves it along p and projects it to zero or more."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate + sum((F.get("p", k) * float(x) for k, x in enumerate(step)), F.lit(0.0)))
    return rate


def default_shares(weighed: DataFrame, domains: list[str]) -> np.ndarray:
    """Target shares that lower those of the domains in REMAINS, and never ask for more of them than there is."""
    sums = weighed.agg(*[F.sum(F.col("n_tokens") * F.get("p", F.lit(i))) for i in range(len(domains))]).first()
    present = np.array([x or 0.0 for x in sums]) / (sum(x or 0.0 for x in sums) or 1)
    lowered = np.array([REMAINS.get(d, 0.0) for d in domains]) * present
    others = np.array([0.0 if d in REMAINS else max(p, 1e-9) for d, p in zip(domains, present)])
    return lowered + others * (1 - lowered.sum()) / others.sum()


def fit_steps(weighed: DataFrame, shares: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Steps of projected gradient descent, from rate 1 for all documents of ``weighed`` (n_tokens, p).

    The squared distance between the domains' expected tokens and their targets
    is minimized. In a metric that weighs documents by tokens, every document's
    gradient is p times the same few numbers, so the rates need no storage:
    they follow from p and the steps so far. Each round is one aggregate, of
    which a handful of sums reach the driver. The step is scaled by the Gram
    matrix of the documents still in use, as in Newton's method, and halved
    when it overshoots. The second result is the greatest difference left between
    a domain's share and its target.
    """
    k = len(shares)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    p = lambda i: F.get("p", i)

    def sums(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rated = weighed.select(F.col("n_tokens").cast("double").alias("t"), "p", _rate(steps).alias("rate"))
        totals = [F.sum(F.col("rate") * F.col("t") * p(i)) for i in range(k)]
        used = [F.sum(F.when(F.col("rate") > 0, F.col("t") * p(i) * p(j))) for i, j in pairs]
        row = [x or 0.0 for x in rated.agg(*totals, *used).first()]
        gram = np.zeros((k, k))
        for (i, j), x in zip(pairs, row[k:]):
            gram[i, j] = gram[j, i] = x
        return np.array(row[:k]), gram

    steps: list[np.ndarray] = []
    have, gram = sums(steps)
    targets = shares * have.sum()
    error = np.linalg.norm(targets - have)
    scale = 1.0
    for _ in range(ROUNDS):
        if error <= TOLERANCE * max(targets.sum(), 1):
            break
        step = scale * np.linalg.pinv(gram, rcond=1e-9, hermitian=True) @ (targets - have)
        new, new_gram = sums([*steps, step])
        if np.linalg.norm(targets - new) < error:
            steps.append(step)
            have, gram, error, scale = new, new_gram, np.linalg.norm(targets - new), min(1.0, 2 * scale)
        else:
            scale /= 2
    return steps, float(np.abs(have - targets).max() / max(targets.sum(), 1))


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] | None = None) -> DataFrame:
    """``docs`` with n_tokens, p (domain probabilities, in the order of ``targets``), rate and off_target.

    ``labelled`` has text and domain. ``targets`` gives each domain's share of
    the tokens; shares are scaled to sum to 1. By default the DOMAINS are mixed so
    that noisy and toxic text becomes rarer. A rate of 2 means using the
    document twice, 0 leaving it out; the corpus keeps its size. off_target, the
    same in all rows, is the greatest difference that is left between a domain's
    share and its target. Without tokens all rates are 1. Columns of these four
    names are replaced.
    """
    domains = list(targets or DOMAINS)
    logs = learn_domains(labelled, domains)
    weighed = stored(posteriors(docs.drop("n_tokens", "p", "rate", "off_target"), logs), "domain-posteriors")
    measured = weighed.select("n_tokens", "p")
    shares = np.array(list(targets.values()), float) if targets else default_shares(measured, domains)
    steps, gap = fit_steps(measured, shares / shares.sum())
    return weighed.withColumns({"rate": _rate(steps), "off_target": F.lit(gap)})


def labelled_domains(docs: DataFrame, labels: DataFrame, sample_rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Texts of at most ``sample_rows`` labelled documents with their domain: toxic, noisy (poor quality) or general."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "noisy").when(F.col("quality") == 1, "general")
    known = labels.select("doc_id", domain.alias("domain")).dropna()
    return docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, sample_rows)), "doc_id").select("text", "domain")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document for a corpus of mostly general text: doc_id, n_tokens, p, rate, off_target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labelled = labelled_domains(docs, read_table(spark, folder, "labels"))
    rated = mix(docs, labelled)
    return rated.select("doc_id", "n_tokens", "p", "rate", "off_target")
