"""Predict a class for untyped subjects from the properties they use.

A naive Bayes model over property-presence features, expressed as
aggregations and joins:

* training subjects are IRI subjects with an rdf:type IRI object; each is
  labelled with its most frequent class (ties: smallest IRI);
* the model keeps, per dump, class sizes ``n_c`` and, for every
  (class, property) pair seen, ``n_cp`` = labelled subjects of the class
  using the property;
* with Laplace smoothing ``a``, a subject with property set S scores class c
  as ``log(n_c / N) + |S| * log(a / (n_c + 2a)) + sum over seen (p, c) of
  log((n_cp + a) / a)``, so only seen pairs need joining: the join is
  sparse and the model is schema-sized, not data-sized;
* every subject is scored against the classes seen with its properties and
  the dump's most frequent class, and takes the best (ties: smallest IRI).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import vocab as V
from .approx import bernoulli
from .common import BY


def subject_features(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct (subject, property) pairs of IRI subjects, rdf:type excluded."""
    return (t.where((F.col("s_kind") == "iri") & (F.col("p") != V.RDF_TYPE))
            .select(*by, "s", "p").distinct())


def subject_labels(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Most frequent rdf:type class of each typed IRI subject (ties: smallest IRI)."""
    typed = (t.where((F.col("s_kind") == "iri") & (F.col("p") == V.RDF_TYPE) & (F.col("o_kind") == "iri"))
             .groupBy(*by, "s", F.col("o").alias("class")).agg(F.count(F.lit(1)).alias("n")))
    return typed.groupBy(*by, "s").agg(
        F.min_by("class", F.struct(-F.col("n"), F.col("class"))).alias("class"))


def fit(features: DataFrame, labels: DataFrame, by: Sequence[str] = BY):
    """Class sizes, (class, property) counts and the dump's feature count."""
    keys = list(by)
    classes = labels.groupBy(*keys, "class").agg(F.count(F.lit(1)).alias("n_c"))
    total = classes.groupBy(*keys).agg(F.sum("n_c").alias("n_all"))
    vocab = features.select(*keys, "p").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("v"))
    pairs = (features.join(labels, keys + ["s"]).groupBy(*keys, "class", "p")
             .agg(F.count(F.lit(1)).alias("n_cp")))
    seen = pairs.join(classes, keys + ["class"]).groupBy(*keys, "class").agg(
        F.count(F.lit(1)).alias("m_c"),
        F.sum(F.log(F.lit(1.0) - (F.col("n_cp") + F.lit(1.0)) / (F.col("n_c") + F.lit(2.0)))).alias("absent_seen"))
    classes = (classes.join(total, keys).join(vocab, keys)
               .join(seen, keys + ["class"], "left").fillna({"m_c": 0, "absent_seen": 0.0}))
    majority = classes.groupBy(*keys).agg(
        F.min_by("class", F.struct(-F.col("n_c"), F.col("class"))).alias("class"))
    return classes, pairs, majority


def predict(model, features: DataFrame, alpha: float = 1.0, by: Sequence[str] = BY) -> DataFrame:
    """Best class of every subject in ``features`` under Bernoulli naive Bayes.

    score(c) = log prior + sum over all properties of log(1 - theta) (a
    per-class constant) + sum over the subject's properties of
    log(theta / (1 - theta)); unseen pairs share one smoothed theta per class,
    so only seen pairs are joined.
    """
    keys = list(by)
    classes, pairs, majority = model
    a = F.lit(alpha)
    theta = (F.col("n_cp") + a) / (F.col("n_c") + 2 * a)
    unseen_odds = F.log(a / (F.col("n_c") + a))
    size = features.groupBy(*keys, "s").agg(F.count(F.lit(1)).alias("k"))
    pairs_w = pairs.join(classes.select(*keys, "class", "n_c"), keys + ["class"]).select(
        *keys, "class", "p", (F.log(theta / (F.lit(1.0) - theta)) - unseen_odds).alias("w"))
    evidence = (features.join(pairs_w, keys + ["p"]).groupBy(*keys, "s", "class")
                .agg(F.sum("w").alias("ev")))
    fallback = size.join(majority, keys).select(*keys, "s", "class", F.lit(0.0).alias("ev"))
    cand = evidence.unionByName(fallback).groupBy(*keys, "s", "class").agg(F.max("ev").alias("ev"))
    unseen_absent = F.log((F.col("n_c") + a) / (F.col("n_c") + 2 * a))
    scored = (cand.join(size, keys + ["s"]).join(classes, keys + ["class"])
              .withColumn("score", F.log(F.col("n_c") / F.col("n_all"))
                          + (F.col("v") - F.col("m_c")) * unseen_absent + F.col("absent_seen")
                          + F.col("k") * unseen_odds + F.col("ev")))
    return scored.groupBy(*keys, "s").agg(
        F.min_by("class", F.struct(-F.col("score"), F.col("class"))).alias("predicted_class"))


def predict_types(features: DataFrame, labels: DataFrame, targets: DataFrame, alpha: float = 1.0,
                  by: Sequence[str] = BY) -> DataFrame:
    """Predict classes for the subjects of ``targets`` (a features frame).

    Subjects with the same set of properties get the same class, so each
    distinct set is scored once and joined back.  A property that every subject
    has then meets the classes once per set and not once per subject.
    """
    keys = list(by)
    sets = (targets.groupBy(*keys, "s").agg(F.sort_array(F.collect_set("p")).alias("properties"))
            .withColumn("shape", F.sha2(F.to_json("properties"), 256)))
    shapes = (sets.groupBy(*keys, F.col("shape").alias("s")).agg(F.first("properties").alias("properties"))
              .select(*keys, "s", F.explode("properties").alias("p")))
    found = predict(fit(features, labels, keys), shapes, alpha, keys).withColumnRenamed("s", "shape")
    return sets.select(*keys, "s", "shape").join(found, keys + ["shape"]).select(*keys, "s", "predicted_class")


def predict_missing_types(t: DataFrame, alpha: float = 1.0, by: Sequence[str] = BY) -> DataFrame:
    """A class for every IRI subject that has no rdf:type statement."""
    keys = list(by)
    feats = subject_features(t, keys)
    labels = subject_labels(t, keys)
    typed_any = t.where(F.col("p") == V.RDF_TYPE).select(*keys, "s").distinct()
    targets = feats.join(typed_any, keys + ["s"], "left_anti")
    out = predict_types(feats, labels, targets, alpha, by=keys)
    return out.select(*keys, F.col("s").alias("subject"), "predicted_class")
