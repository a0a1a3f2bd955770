"""Jobs that judge saved models: what drives a prediction, whom a model treats worse, and whether a new fit is better."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.functions.missing import is_missing_number
from scorecast.functions.split import is_train
from scorecast.layout import CATEGORY_COLUMNS, DEFAULT_ELASTIC_NET_PARAM, DEFAULT_REG_PARAM, HABIT_COLUMNS, ID_COLUMN, LABEL_COLUMN
from scorecast.operators.encoding import layout_from_names
from scorecast.operators.model_metrics import model_metrics
from scorecast.operators.models import SavedModel, load_model, load_models
from scorecast.operators.spellings import category_spellings
from scorecast.operators.tablefit import METRICS, feature_scaling, part_moments, scaled_model
from scorecast.plans.landing import merge_landed_students
from scorecast.plans.models import student_prediction
from scorecast.plans.students import complete_students, encoded_rows, student_layout
from scorecast.session import work_dir
from scorecast.sources.tables import read_models, read_students, table_path


def explain_student_scores(spark: SparkSession, data_dir: str, model_id: int = 1, k: int = 3) -> DataFrame:
    """For each student row the ``k`` answers that pull its predicted score down most, lowest effect first.

    An answer's effect is its coefficient times its scaled value, added up over a category's indicators.
    A missing habit has no effect, so such rows get a prediction here too.
    """
    model = load_model(spark, data_dir, model_id)
    layout = layout_from_names(model.feature_names, HABIT_COLUMNS, CATEGORY_COLUMNS)
    effects = {}
    for (column, level), scaled, weight in zip(layout.specs, model.scaled_terms(layout.feature_exprs()), model.coefficients):
        effect = F.lit(weight) * scaled
        if level is None:
            effect = F.when(is_missing_number(F.col(column).cast("double")), 0.0).otherwise(effect)
        effects[column] = effects[column] + effect if column in effects else effect
    parts = F.array(*[F.struct(effect.alias("effect"), F.lit(column).alias("column")) for column, effect in effects.items()])
    prediction = F.aggregate("parts", F.lit(model.intercept), lambda total, part: total + part["effect"])
    lowest = F.slice(F.array_sort(F.filter("parts", lambda part: part["effect"] < 0)), 1, k)
    ranked = read_students(spark, data_dir).select(ID_COLUMN, parts.alias("parts")).select(ID_COLUMN, prediction.alias("prediction"), F.posexplode(lowest).alias("position", "part"))
    return ranked.select(ID_COLUMN, "prediction", (F.col("position") + 1).alias("rank"), "part.column", "part.effect")


def model_error_by_group(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """A saved model's error and bias for each level of every category column; a bias above 0 means scores predicted too high.

    Levels are grouped whatever their spelling, missing answers under the empty text. Errors are added
    up by raw value first, so only a few sums are shuffled and joined with the spellings.
    """
    students = read_students(spark, data_dir)
    label = F.col(LABEL_COLUMN).cast("double")
    scored = students.select(*CATEGORY_COLUMNS, label.alias("label"), student_prediction(load_model(spark, data_dir, model_id), students).alias("prediction"))
    scored = scored.filter(~is_missing_number(F.col("label")) & F.col("prediction").isNotNull())
    long = scored.select(*CATEGORY_COLUMNS, (F.col("prediction") - F.col("label")).alias("e")).unpivot(["e"], list(CATEGORY_COLUMNS), "column", "value")
    sums = long.groupBy("column", "value").agg(F.count("*").alias("n"), F.sum(F.col("e") * F.col("e")).alias("squared"), F.sum(F.abs("e")).alias("absolute"), F.sum("e").alias("e"))
    levels = sums.join(category_spellings(students, CATEGORY_COLUMNS), ["column", "value"], "left").groupBy("column", F.coalesce("spelling", F.lit("")).alias("level"))
    n = F.sum("n")
    return levels.agg(n.alias("n"), F.sqrt(F.sum("squared") / n).alias("rmse"), (F.sum("absolute") / n).alias("mae"), (F.sum("e") / n).alias("bias"))


def retrain_and_publish_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reg_param: float = DEFAULT_REG_PARAM,
    elastic_net_param: float = DEFAULT_ELASTIC_NET_PARAM,
) -> DataFrame:
    """A model fitted on the updated student table, compared with every saved model on held-out students.

    ``output`` becomes a data folder of its own: the updated ``student_habits``, and ``scoring_models`` with
    all saved models and, if its RMSE is below all of theirs, the new one. Later sessions score with it by
    passing that folder to ``predict_rows``. The tables in ``data_dir`` stay as they are.
    """
    out = output or work_dir(spark, "published-model")
    rows = complete_students(merge_landed_students(spark, data_dir, output=table_path(out, "student_habits")))
    seen = is_train(F.col(ID_COLUMN))
    layout = student_layout(rows.filter(seen))
    train = part_moments(encoded_rows(rows.filter(seen), layout)).get(0)
    models = load_models(spark, data_dir)
    new = None
    if train:
        means, stds = feature_scaling(train)
        intercept, weights = scaled_model(train, *train.fit(reg_param, elastic_net_param))
        new_id = max((m.model_id for m in models), default=0) + 1
        new = SavedModel(new_id, reg_param, elastic_net_param, layout.names, means.tolist(), stds.tolist(), weights.tolist(), intercept)
        models.append(new)
    names = list(dict.fromkeys(n for m in models for n in m.feature_names))
    test = encoded_rows(rows.filter(~seen), layout_from_names(names, HABIT_COLUMNS, CATEGORY_COLUMNS))
    metrics = {row.model_id: row for row in model_metrics(test, models, names).collect()}
    better = new is not None and all(metrics[new.model_id].rmse < row.rmse for i, row in metrics.items() if i != new.model_id)
    table = read_models(spark, data_dir)
    if better:
        row = asdict(new) | {"trained_at": datetime.now(timezone.utc)}
        table = table.unionByName(spark.createDataFrame([tuple(row.get(c) for c in table.columns)], table.schema))
    table.write.parquet(table_path(out, "scoring_models"))
    return spark.createDataFrame([(*row, better and i == new.model_id) for i, row in metrics.items()], f"model_id long, n long, {METRICS}, published boolean")
