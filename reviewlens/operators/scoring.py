"""Scoring reviews with fitted linear model bundles stored as a weight table.

A bundle (``v1``, ``v2``, ``v3``) has a ``text`` component: a tf-idf vocabulary with one
weight per 1-2-word term, weights for scaled numeric features and an intercept. ``v3``
adds a ``behaviour`` component (rating, helpful votes, verified purchase) and blends
the two probabilities: alpha * p_text + (1 - alpha) * p_behaviour.

Scoring plan for a table of texts:
  1. terms of each text -> (term, tf) pairs in one row (counted over Arrow batches, no shuffle), once for
     all bundles that score the text;
  2. explode, join the vocabulary (one row per term with the numbers of every bundle; Spark decides
     by its size whether to broadcast it), weight (1 + ln tf) * idf, partial-aggregate sum(w^2) and
     sum(w * coef) per text and bundle: small rows cross the shuffle;
  3. join back to the texts (which never travel with their terms) and add the
     numeric part: coef * (x - mean) / std against a one-row-per-bundle table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as TX


def clean_weights(weights: DataFrame) -> DataFrame:
    """Weight rows with repeated copies removed (copies agree on every column)."""
    return weights.dropDuplicates(["bundle", "component", "kind", "feature"])


def term_weights(weights: DataFrame) -> DataFrame:
    """(term, uses) for the text components' vocabularies; uses: bundle, idf and coef of each bundle with the term.

    A term row without an idf cannot be weighted and is left out of the vocabulary.
    """
    terms = weights.where((F.col("component") == "text") & (F.col("kind") == "term") & F.col("idf").isNotNull())
    use = F.struct("bundle", "idf", F.col("weight").alias("coef"))
    return terms.groupBy(F.col("feature").alias("term")).agg(F.collect_list(use).alias("uses"))


def numeric_weights(weights: DataFrame) -> DataFrame:
    """One row per (bundle, component): intercept plus coef/mean/std for each numeric feature.

    Features a component does not use get coefficient 0; a zero std is read as 1.
    """
    known = set(TX.NUMERIC_FEATURES)
    rows = weights.where(F.col("kind").isin("numeric", "intercept"))
    aggs = [F.coalesce(F.max(F.when(F.col("kind") == "intercept", F.col("weight"))), F.lit(0.0)).alias("intercept")]
    for f in TX.NUMERIC_FEATURES:
        is_f = (F.col("kind") == "numeric") & (F.col("feature") == f)
        aggs += [
            F.coalesce(F.max(F.when(is_f, F.col("weight"))), F.lit(0.0)).alias(f"coef_{f}"),
            F.coalesce(F.max(F.when(is_f, F.col("mean"))), F.lit(0.0)).alias(f"mean_{f}"),
            F.max(F.when(is_f, F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))).alias(f"std_{f}"),
        ]
    unknown = rows.where((F.col("kind") == "numeric") & ~F.col("feature").isin(*known))
    if unknown.limit(1).count():
        bad = [r[0] for r in unknown.select("feature").distinct().limit(5).collect()]
        raise ValueError(f"model weights use unknown numeric features: {bad}")
    return rows.groupBy("bundle", "component").agg(*aggs)


def tfidf_dot(docs: DataFrame, keys: Sequence[str], vocab: DataFrame) -> DataFrame:
    """Per (keys, bundle): dot product of the L2-normalised sublinear tf-idf vector with the
    term coefficients. ``docs`` holds keys, bundles (those that score the text) and text. Texts
    without any vocabulary term get no row (their text part is 0)."""
    counted = docs.select(*keys, "bundles", TX.term_counts("text").alias("terms"))
    # A plain explode makes Spark filter by size(terms) below the projections, with the whole term
    # expression written out in that filter. The last filter drops the null term of an empty text.
    pairs = counted.select(*keys, "bundles", F.explode_outer("terms").alias("t"))
    # An outer join, so that Spark never broadcasts the terms of the texts, whose number it underestimates.
    joined = pairs.select(*keys, "bundles", F.col("t.term").alias("term"), F.col("t.tf").alias("tf")).join(vocab, "term", "left")
    used = joined.select(*keys, "bundles", "tf", F.inline_outer("uses")).where(F.array_contains("bundles", F.col("bundle")))
    w = (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf")
    agg = used.groupBy(*keys, "bundle").agg(F.sum(w * w).alias("ss"), F.sum(w * F.col("coef")).alias("dot"))
    return agg.select(*keys, "bundle", F.when(F.col("ss") > 0, F.col("dot") / F.sqrt("ss")).otherwise(0.0)
                      .alias("text_dot"))


def _numeric_margin(prefix: str, features: Sequence[str]) -> Column:
    total = F.col(f"{prefix}intercept")
    for f in features:
        scaled = (F.col(f) - F.col(f"{prefix}mean_{f}")) / F.coalesce(F.col(f"{prefix}std_{f}"), F.lit(1.0))
        coef = F.col(f"{prefix}coef_{f}")
        # A feature that the component does not use adds nothing, even if its value is infinite.
        total = total + F.when(coef == 0, F.lit(0.0)).otherwise(coef * scaled)
    return total


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score(docs: DataFrame, keys: Sequence[str], weights: DataFrame, settings: DataFrame,
          profile: str = "serving", with_parts: bool = False) -> DataFrame:
    """Fake probability of every row of ``docs`` under its bundle or bundles.

    ``docs`` columns: unique keys..., text, rating, helpful_vote, verified_purchase (numbers already
    parsed, absent = 0), and either bundle or the array bundles, which gives one row per entry and
    costs the text work once. Returns the columns of docs (bundle for bundles) plus ``p`` (probability),
    ``label`` ('fake' when p >= the bundle threshold), ``threshold`` and ``model_version``;
    with ``with_parts`` also the text-model probability, the behaviour-model probability
    and the blend weight (the last two null for bundles without a behaviour model).
    """
    weights = clean_weights(weights)
    vocab = term_weights(weights)
    numeric = numeric_weights(weights)
    text_num = numeric.where(F.col("component") == "text").drop("component")
    beh = numeric.where(F.col("component") == "behaviour").drop("component")
    beh = beh.select("bundle", *[F.col(c).alias(f"b_{c}") for c in beh.columns if c != "bundle"])
    conf = settings.select("bundle", "model_version", "threshold", "blend_weight_text")

    if "bundles" not in docs.columns:
        docs = docs.withColumn("bundles", F.array("bundle")).drop("bundle")
    feats = docs.withColumns(TX.style_feature_columns(F.col("text"), profile))
    feats = feats.withColumns({
        "rating": F.col("rating").cast("double"),
        "helpful_vote": F.col("helpful_vote").cast("double"),
        "verified_purchase": F.col("verified_purchase").cast("double"),
    })
    feats = feats.withColumn("bundle", F.explode("bundles"))
    dots = tfidf_dot(docs, keys, vocab)
    # Model tables hold one row per bundle: broadcasting them is bounded by the bundle count.
    scored = (feats.join(dots, [*keys, "bundle"], "left")
              .join(F.broadcast(text_num), "bundle")
              .join(F.broadcast(beh), "bundle", "left")
              .join(F.broadcast(conf), "bundle"))
    text_margin = F.coalesce(F.col("text_dot"), F.lit(0.0)) + _numeric_margin("", TX.NUMERIC_FEATURES)
    beh_margin = _numeric_margin("b_", TX.BEHAVIOUR_FEATURES)
    p_text = sigmoid(text_margin)
    alpha = F.col("blend_weight_text")
    blended = F.col("b_intercept").isNotNull()
    out = scored.withColumns({
        "p_text": p_text,
        "p_meta": F.when(blended, sigmoid(beh_margin)),
        "alpha": F.when(blended, alpha),
    })
    out = out.withColumn("p", F.when(blended, blend_probability(F.col("p_text"), F.col("p_meta"), F.col("alpha")))
                         .otherwise(F.col("p_text")))
    out = out.withColumn("label", F.when(F.col("p") >= F.col("threshold"), F.lit("fake")).otherwise(F.lit("genuine")))
    keep = ["bundle" if c == "bundles" else c for c in docs.columns] + ["p", "label", "threshold", "model_version"]
    if with_parts:
        keep += ["p_text", "p_meta", "alpha"]
    return out.select(*keep)


def blend_probability(p_text: Column, p_meta: Column, alpha: Column) -> Column:
    """alpha * p_text + (1 - alpha) * p_meta."""
    return alpha * p_text + (F.lit(1.0) - alpha) * p_meta


def percent(p: Column) -> Column:
    """Probability as a percentage with two decimals."""
    return F.round(p * F.lit(100.0), 2)
