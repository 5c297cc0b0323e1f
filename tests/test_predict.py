"""Type prediction beats predicting the most frequent class on held-out subjects."""

from pyspark.sql import functions as F

from lodlens.operators import predict as PR
from lodlens.operators.approx import bernoulli

from .conftest import data_dir


def test_held_out_accuracy(spark):
    # The largest tables give a held-out fifth big enough to compare accuracies.
    t = spark.read.parquet(f"{data_dir('sf0.1')}/triples.parquet")
    curated = spark.read.parquet(f"{data_dir('sf0.1')}/curated_triples.parquet").select(t.columns)
    both = t.unionByName(curated)
    feats, labels = PR.subject_features(both), PR.subject_labels(both)
    held = bernoulli(F.col("s"), 0.2, 11)
    train, test = labels.where(~held), labels.where(held)
    # Untyped subjects always have other properties; evaluate held-out ones alike.
    targets = feats.join(test.select("dump_id", "s"), ["dump_id", "s"], "left_semi")
    majority = PR.fit(feats, train)[2].withColumnRenamed("class", "most")
    is_curated = curated.select("dump_id", "s").distinct().withColumn("curated", F.lit(1))
    right = F.avg((F.col("class") == F.col("predicted_class")).cast("int"))
    scored = (test.join(PR.predict_types(feats, train, targets), ["dump_id", "s"]).join(majority, "dump_id")
              .join(is_curated, ["dump_id", "s"], "left"))
    model, most = scored.agg(right, F.avg((F.col("class") == F.col("most")).cast("int"))).first()
    assert model > most
    assert scored.where("curated = 1").agg(right).first()[0] >= 0.8


def test_every_untyped_subject_gets_a_seen_class(spark):
    t = spark.read.parquet(f"{data_dir('sf0.001')}/triples.parquet")
    out = PR.predict_missing_types(t)
    untyped = (t.where("s_kind = 'iri'").select("dump_id", "s").distinct()
               .join(t.where(F.col("p") == "http://www.w3.org/1999/02/22-rdf-syntax-ns#type")
                     .select("dump_id", "s"), ["dump_id", "s"], "left_anti"))
    assert out.count() == untyped.count()
    seen = PR.subject_labels(t).select("dump_id", F.col("class").alias("predicted_class")).distinct()
    assert out.join(seen, ["dump_id", "predicted_class"], "left_anti").count() == 0
