"""Scoring jobs: predict default probabilities for open invoices and build the collections worklist."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.outcomes import risk_band
from payrisk.jobs.staging import HISTORICAL_TABLES, read_raw, stage_tables
from payrisk.models.variants import load_model, predict
from payrisk.operators.cleaning import Customers
from payrisk.operators.features import build_scoring_table
from payrisk.operators.sequences import with_row_number
from payrisk.session import shuffles_sized_for
from payrisk.sources.delimited import write_delimited
from payrisk.sources.schemas import INVOICE_KEYS
from payrisk.sources.scratch import materialize
from payrisk.sources.warehouse import Warehouse

RAW_TABLES = [*HISTORICAL_TABLES, "open_invoices"]


def score_invoices(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the invoice keys and predicted default probability for each row of a scoring table."""
    return predict(model, features).select(*INVOICE_KEYS, "default_probability")


def score_raw_files(
    warehouse: Warehouse,
    model_folder: str,
    output_folder: str,
    use_history: bool = False,
    sep: str = ";",
) -> DataFrame:
    """Stage the four raw files and score the open invoices with a saved model. Reruns overwrite all outputs.

    Writes the cleaned tables and the returned ``scores`` to the processed zone. ``<output_folder>/scores.csv`` contains
    the customer, month and default probability of every open invoice. With ``use_history``, the features of the
    open invoices incorporate each customer's past invoices, as they do in training.
    """
    model = load_model(warehouse.spark, model_folder)
    registry, profile, invoices, open_invoices = read_raw(warehouse, RAW_TABLES, sep)
    staged = stage_tables(registry, profile, invoices, warehouse)
    open_invoices = warehouse.write("open_invoices", open_invoices)
    history = [staged["invoices"]] if use_history else []
    with shuffles_sized_for(open_invoices, staged["monthly_profile"], *history):
        features = build_scoring_table(
            open_invoices,
            Customers.of(staged["registry"], staged["monthly_profile"]),
            *history
        )
        scores = warehouse.write("scores", score_invoices(model, features))
    write_delimited(scores.drop("invoice_id"), output_folder, "scores")
    return scores


def worklist(scores: DataFrame) -> DataFrame:
    """Add each invoice's ``risk_band`` and its rank within the month (``place``) by descending default probability."""
    probability = F.col("default_probability")
    banded_scores = materialize(scores).withColumn("risk_band", risk_band(probability))
    return with_row_number(
        banded_scores, ["ref_month"], [-probability, "invoice_id"], "place"
    )
