"""A learned score for whether two person records from different sources are the same person.

Training pairs come from the person numbers that jail bookings and dispatch
person rows share: each person number gives one positive pair (its canonical
record on each side) and one negative pair (its jail record against the
dispatch record of the next person number in a hash bucket). Pairs are formed
by equi-joins on (person number) and on (bucket, rank), never by pairing all
records of a block, so work grows linearly. A logistic regression over name,
birth-date and sex similarity features is trained on 80% of person numbers and
scored on the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import dates
from blotter.functions.names import free_text_parts, match_name
from blotter.functions.text import clean, strip
from blotter.plans.dispatch_common import with_route
from blotter.plans.jail import with_booking_times
from blotter.session import new_run_dir, use_utc
from blotter.sources.files import read_table

FEATURES = ["same_last", "same_first", "same_dob", "same_sex", "last_similarity", "first_similarity",
            "same_last_sound", "dob_year_gap", "dob_day_month_swapped"]


def jail_records(spark: SparkSession, base: str) -> DataFrame:
    """(mni, last, first, dob, sex) of booking rows, names upper-cased and suffix-free."""
    df = with_booking_times(read_table(spark, base, "jail_bookings"))
    name = strip("JName")
    after = F.regexp_extract(name, r"(?s)^[^,]*,(.*)$", 1)
    return df.select(clean("MNI_No").alias("mni"), match_name(F.substring_index(name, ",", 1)).alias("last"),
                     F.upper(F.get(F.split(strip(after), r"\s+"), 0)).alias("first"), F.col("birth_date").alias("dob"),
                     F.upper(clean("Sex")).alias("sex"))


def dispatch_records(spark: SparkSession, base: str) -> DataFrame:
    """(mni, last, first, dob, sex) of person rows routed as people."""
    df = with_route(read_table(spark, base, "dispatch_persons")).filter("is_person")
    parts = df.withColumn("p", free_text_parts("OName"))
    return parts.select(clean("MNI_No").alias("mni"), match_name(F.col("p.last_name")).alias("last"),
                        F.upper(F.col("p.first_name")).alias("first"),
                        dates.parse_date("DOB", dates.DISPATCH_DOB_LAYOUTS).alias("dob"),
                        F.upper(clean("OSex")).alias("sex"))


def agency_records(spark: SparkSession, base: str) -> DataFrame:
    """(record_id, last, first, dob, sex) of agency suspects, for scoring."""
    from blotter.plans.agency import agency, local_id, with_dates

    df = with_dates(read_table(spark, base, "agency_arrests"))
    return df.select(F.concat_ws(":", agency(), local_id()).alias("record_id"), match_name("SuspectLastName").alias("last"),
                     F.upper(clean("SuspectFirstName")).alias("first"), F.col("birth_date").alias("dob"),
                     F.upper(F.substring(clean("SuspectGender"), 1, 1)).alias("sex"))


def canonical(records: DataFrame) -> DataFrame:
    """One record per person number: the smallest (last, first, dob, sex) variant, combined map-side."""
    rec = F.struct("last", "first", "dob", "sex")
    return (records.filter("mni is not null and last is not null").groupBy("mni")
            .agg(F.min(rec).alias("r")).select("mni", "r.*"))


def _similarity(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(a.isNotNull() & b.isNotNull() & (longest > 0), 1.0 - F.levenshtein(a, b) / longest).otherwise(0.0)


def pair_features(pairs: DataFrame) -> DataFrame:
    """Similarity features of (l_*, r_*) record pairs, all doubles in [0, 1] or small counts."""
    def same(a, b):
        return F.coalesce((F.col(a) == F.col(b)).cast("double"), F.lit(0.0))

    gap = F.abs(F.year("l_dob") - F.year("r_dob"))
    swapped = ((F.month("l_dob") == F.dayofmonth("r_dob")) & (F.dayofmonth("l_dob") == F.month("r_dob"))
               & (F.year("l_dob") == F.year("r_dob")) & (F.col("l_dob") != F.col("r_dob")))
    return pairs.withColumns({
        "same_last": same("l_last", "r_last"), "same_first": same("l_first", "r_first"), "same_dob": same("l_dob", "r_dob"),
        "same_sex": same("l_sex", "r_sex"), "last_similarity": _similarity(F.col("l_last"), F.col("r_last")),
        "first_similarity": _similarity(F.col("l_first"), F.col("r_first")),
        "same_last_sound": F.coalesce((F.soundex("l_last") == F.soundex("r_last")).cast("double"), F.lit(0.0)),
        "dob_year_gap": F.coalesce(F.least(gap, F.lit(10)).cast("double") / 10.0, F.lit(1.0)),
        "dob_day_month_swapped": F.coalesce(swapped.cast("double"), F.lit(0.0)),
    })


def _side(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}_{c}") if c != "mni" else F.col(c) for c in df.columns])


def labelled_pairs(jail: DataFrame, dispatch: DataFrame, buckets: int = 64) -> DataFrame:
    """Positive and negative (jail, dispatch) record pairs with ``label``, one of each per shared person number."""
    j, d = canonical(jail), canonical(dispatch)
    shared = j.select("mni").join(d.select("mni"), "mni")
    h = F.xxhash64("mni")
    ranked = shared.select("mni", F.pmod(h, F.lit(buckets)).alias("bucket"), h.alias("h"))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy("h", "mni")))
    ranked = ranked.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
    left = _side(j, "l").join(ranked, "mni")
    right = _side(d, "r").withColumnRenamed("mni", "r_mni").join(
        ranked.select(F.col("mni").alias("r_mni"), "bucket", "rank", "size"), "r_mni")
    positives = left.join(right.drop("bucket", "rank", "size"), F.col("mni") == F.col("r_mni")).withColumn("label", F.lit(1.0))
    # Each person meets the next one of the bucket, the last one the first.
    negatives = (left.join(right.withColumn("rank", F.when(F.col("rank") == 1, F.col("size")).otherwise(F.col("rank") - 1)).drop("size"), ["bucket", "rank"])
                 .where("mni != r_mni").withColumn("label", F.lit(0.0)))
    cols = ["mni", "r_mni", "l_last", "l_first", "l_dob", "l_sex", "r_last", "r_first", "r_dob", "r_sex", "label"]
    return positives.select(*cols).unionByName(negatives.select(*cols))


def person_match_model(spark: SparkSession, base: str, train_share: float = 0.8) -> DataFrame:
    """Train the pair classifier and return held-out pairs with their label and score; the model is saved."""
    use_utc(spark)
    pairs = pair_features(labelled_pairs(jail_records(spark, base), dispatch_records(spark, base)))
    is_train = (F.pmod(F.xxhash64("mni", F.lit("split")), F.lit(1000)) < int(train_share * 1000))
    root = new_run_dir(spark, "person_match_model")
    pairs.write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
                     ).fit(pairs.filter(is_train))
    model.write().save(f"{root}/model")
    # The fitted model holds its training session, which tasks can't take; the saved one does not.
    held_out = PipelineModel.load(f"{root}/model").transform(pairs.filter(~is_train))
    from pyspark.ml.functions import vector_to_array

    return held_out.select(F.col("mni").alias("left_id"), F.col("r_mni").alias("right_id"), "label",
                           F.get(vector_to_array("probability"), 1).alias("score"), F.col("prediction"))
