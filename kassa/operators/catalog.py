"""Product names against the catalog: spelling variants, categories, doubtful labels."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.operators.joins import lookup_join
from kassa.sources.stages import materialize


def fold_name(name: Column) -> Column:
    """Lower case, е for ё, single spaces for any white space, none at the ends."""
    plain = F.translate(F.lower(name), "ё", "е")
    return F.trim(F.regexp_replace(plain, r"[\s\x0B\x85\p{Z}]+", " "))


def match_item_variants(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog name of each printed product name: ``item, lines, catalog_item, match``.

    ``match`` tells the first rule that applies: ``exact`` text, ``folded``
    (see ``fold_name``), ``prefix`` (the longest catalog name that the printed
    one goes on from after a space), or ``none``.
    """
    names = catalog.select("item").where(F.col("item").isNotNull()).distinct()
    folded = materialize(names.groupBy(fold_name(F.col("item")).alias("folded"))
                         .agg(F.min("item").alias("catalog_item")), "folded-catalog")
    longest = folded.agg(F.max(F.length("folded"))).first()[0] or 0
    items = (lines.where(F.col("item").isNotNull()).groupBy("item").agg(F.count("*").alias("lines"))
             .withColumn("folded", fold_name(F.col("item"))))
    known = items.join(names.withColumn("exact", F.lit(True)), "item", "left")
    known = materialize(known.join(folded, "folded", "left"), "matched-items")
    # No catalog name is longer than `longest`, so no later space can end one.
    ends = F.filter(F.sequence(F.lit(1), F.least(F.length("folded"), F.lit(longest + 1))),
                    lambda i: F.substring(F.col("folded"), i, F.lit(1)) == " ")
    starts = (known.where("exact is null and catalog_item is null")
              .select("item", F.explode(ends).alias("end"), "folded")
              .select("item", F.expr("substring(folded, 1, end - 1)").alias("folded"))
              .where("folded <> ''"))
    begun = (lookup_join(starts, folded, "folded").groupBy("item")
             .agg(F.max_by("catalog_item", F.length("folded")).alias("begun")))
    rule = (F.when(F.col("exact"), "exact").when(F.col("catalog_item").isNotNull(), "folded")
            .when(F.col("begun").isNotNull(), "prefix").otherwise("none"))
    return known.join(begun, "item", "left").select(
        "item", "lines",
        F.when(F.col("exact"), F.col("item")).otherwise(F.coalesce("catalog_item", "begun"))
        .alias("catalog_item"), rule.alias("match"))


def name_features(name: Column) -> Column:
    """The words of a folded name and their runs of four characters."""
    words = F.split(fold_name(name), " ")
    pieces = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - 3, F.lit(1))),
        lambda i: F.substring(w, i, F.lit(4))))
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("="), w)), F.flatten(pieces))


def categorize_items(items: DataFrame, buckets: int = 1 << 16) -> DataFrame:
    """A category for every name, learnt from labelled names.

    ``items`` has ``item, basket_id, item_type``.  Labelled items whose
    ``basket_id`` is divisible by 5 are held out of training, to measure the
    predictions on.  Without any label to learn from, predictions are null.
    Training only sums counts, so equal input gives equal predictions.
    """
    known = F.col("item_type").isNotNull()
    rows = materialize(items.select(
        "item", "item_type", (known & (F.col("basket_id") % 5 == 0)).alias("held_out"),
        name_features(F.col("item")).alias("words")), "name-features")
    training = rows.where(known & ~F.col("held_out"))
    kept = rows.columns[:3]
    if training.isEmpty():
        return rows.select(*kept, F.lit(None).cast("string").alias("predicted_type"))
    labels = StringIndexer(inputCol="item_type", outputCol="label", stringOrderType="alphabetAsc").fit(training)
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=buckets, binary=True),
        NaiveBayes(smoothing=0.1)]).fit(labels.transform(training))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels.labels)
    return back.transform(model.transform(rows)).select(*kept, "predicted_type")


def suspect_labels(neighbors: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose nearest neighbours mostly have another label.

    ``neighbors`` has ``item, neighbor``; ``items`` has ``item, item_type,
    lines``.  Neighbours without a label do not vote; of labels with equal
    votes the smaller one counts.
    """
    labelled = items.where(F.col("item_type").isNotNull()).select("item", "item_type", "lines")
    voters = labelled.select(F.col("item").alias("neighbor"), F.col("item_type").alias("neighbor_type"))
    votes = (neighbors.join(voters, "neighbor").groupBy("item", "neighbor_type")
             .agg(F.count("*").alias("n")).join(labelled, "item"))
    own = F.when(F.col("neighbor_type") == F.col("item_type"), F.col("n")).otherwise(0)
    best = F.min(F.struct((-F.col("n")).alias("n"), "neighbor_type"))
    return (votes.groupBy("item", "item_type", "lines").agg(best.alias("best"), F.sum(own).alias("own_votes"))
            .select("item", "item_type", "best.neighbor_type", (-F.col("best.n")).alias("votes"),
                    "own_votes", "lines").where("votes > own_votes"))
