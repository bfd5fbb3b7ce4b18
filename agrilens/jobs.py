"""One entry point per query: ``job(spark, data_dir)`` reads the stored tables
under ``data_dir`` and returns the query's DataFrame.

Optional keyword arguments carry the query's parameters (selection, k,
crops, ...). Their defaults describe the plain dashboard view: an empty
selection, which covers the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.operators import aggregates as agg
from agrilens.operators import display as dp
from agrilens.operators import lookups as lk
from agrilens.operators import messages as msg
from agrilens.operators import outlook as ol
from agrilens.operators import profiling as pf
from agrilens.operators import rankings as rk
from agrilens.operators import recommend as rc
from agrilens.operators import selection as sel
from agrilens.operators import trends as tr
from agrilens.plans import batches as bt
from agrilens.plans import dashboard as db
from agrilens.plans import reports as rp
from agrilens.schema import CLEAN_COLUMNS
from agrilens.session import new_work_path, read_table, shared_dir, table_path
from agrilens.sources import crop_csv as csv
from agrilens.sources import crop_merge as mg
from agrilens.sources import weather as wx
from agrilens.sources import workbooks as wb
from agrilens.streaming import jobs as st

# Search text used by the search box job when none is given.
DEFAULT_SEARCH = "an"
# Crops compared when none are named.
COMPARE_A, COMPARE_B = "rice", "cotton"


def _crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crop_data")


def filter_selection_job(spark, data_dir, selection=None):
    cols = ["id", "dist_code", "year", "state_code", "state_name", "dist_name", "crop", "area_ha",
            "yield_kg_per_ha", "ph", "rainfall_mm", "temperature_c", "humidity_pct"]
    return sel.filter_selection(_crops(spark, data_dir), selection).select(*cols)


def filter_excluding_job(spark, data_dir, selection=None, exclude=("state",)):
    cols = ["id", "year", "state_name", "dist_name", "crop", "area_ha", "yield_kg_per_ha"]
    return sel.filter_excluding(_crops(spark, data_dir), selection, exclude).select(*cols)


def crop_year_state_job(spark, data_dir):
    return agg.crop_year_state(_crops(spark, data_dir))


def kpis_job(spark, data_dir, selection=None):
    return agg.kpis(_crops(spark, data_dir), selection)


def yield_delta_job(spark, data_dir, selection=None):
    return agg.yield_delta(_crops(spark, data_dir), selection)


def dataset_overview_job(spark, data_dir):
    return agg.dataset_overview(_crops(spark, data_dir))


def yield_trend_job(spark, data_dir, selection=None):
    return agg.yield_trend(_crops(spark, data_dir), selection)


def crop_trend_by_state_job(spark, data_dir, crop="rice"):
    return tr.crop_trend_by_state(_crops(spark, data_dir), crop)


def climate_yield_fit_job(spark, data_dir, selection=None):
    return tr.climate_yield_fit(_crops(spark, data_dir), selection)


def area_trend_job(spark, data_dir, selection=None):
    return agg.area_trend(_crops(spark, data_dir), selection)


def yield_by_crop_job(spark, data_dir, selection=None):
    return agg.yield_by_crop(_crops(spark, data_dir), selection)


def yield_by_state_job(spark, data_dir, selection=None):
    return agg.yield_by_state(_crops(spark, data_dir), selection)


def area_by_state_job(spark, data_dir, selection=None):
    return agg.area_by_state(_crops(spark, data_dir), selection)


def area_by_crop_job(spark, data_dir, selection=None):
    return agg.area_by_crop(_crops(spark, data_dir), selection)


def ph_distribution_job(spark, data_dir, selection=None):
    return agg.ph_distribution(_crops(spark, data_dir), selection)


def crop_summary_job(spark, data_dir, crops=None):
    return agg.crop_summary(_crops(spark, data_dir), crops)


def yield_by_state_crop_job(spark, data_dir, selection=None):
    return agg.yield_by_state_crop(_crops(spark, data_dir), selection)


def dimension_values_job(spark, data_dir, q=""):
    return agg.dimension_values(_crops(spark, data_dir), q)


def districts_for_states_job(spark, data_dir, states=None):
    return agg.districts_for_states(_crops(spark, data_dir), states)


def search_dimensions_job(spark, data_dir, q=DEFAULT_SEARCH):
    return agg.search_dimensions(_crops(spark, data_dir), q)


# Rankings -----------------------------------------------------------------

def top_states_job(spark, data_dir, selection=None, k=10):
    return rk.top_states(_crops(spark, data_dir), selection, k)


def top_districts_job(spark, data_dir, selection=None, k=10):
    return rk.top_districts(_crops(spark, data_dir), selection, k)


def top_crop_per_state_job(spark, data_dir, selection=None):
    return rk.top_crop_per_state(_crops(spark, data_dir), selection)


def top_states_per_crop_job(spark, data_dir, k=3):
    return rk.top_states_per_crop(_crops(spark, data_dir), k)


def top_districts_per_crop_job(spark, data_dir, k=3):
    return rk.top_districts_per_crop(_crops(spark, data_dir), k)


def attach_best_locations_job(spark, data_dir):
    return rk.best_locations(_crops(spark, data_dir))


def overall_leaders_job(spark, data_dir):
    return rk.overall_leaders(_crops(spark, data_dir))


def state_crop_grid_job(spark, data_dir, selection=None, k=12):
    return rk.state_crop_grid(_crops(spark, data_dir), selection, k)


def yield_heatmap_job(spark, data_dir, selection=None, k=12):
    return rk.yield_heatmap(_crops(spark, data_dir), selection, k)


def state_yield_index_job(spark, data_dir, selection=None):
    return rk.state_yield_index(_crops(spark, data_dir), selection)


# Map, radar and comparison lookups -----------------------------------------

def state_summary_job(spark, data_dir, selection=None):
    return lk.state_summary(_crops(spark, data_dir), selection)


def nutrient_profile_job(spark, data_dir, selection=None, by_crop=False):
    return lk.nutrient_profile(_crops(spark, data_dir), selection, by_crop)


def read_region_names_job(spark, data_dir):
    return lk.region_features(read_table(spark, data_dir, "region_maps"))


def region_coverage_job(spark, data_dir, selection=None, map_id=1, aliases=None):
    return lk.region_coverage(read_table(spark, data_dir, "region_maps"), _crops(spark, data_dir),
                              selection, map_id, aliases)


def state_map_panel_job(spark, data_dir, selection=None, map_id=1, aliases=None):
    return lk.state_map_panel(read_table(spark, data_dir, "region_maps"), _crops(spark, data_dir),
                              selection, map_id, aliases)


def compare_trends_job(spark, data_dir, a=COMPARE_A, b=COMPARE_B):
    return lk.compare_trends(_crops(spark, data_dir), a, b)


def compare_crops_job(spark, data_dir, a=COMPARE_A, b=COMPARE_B):
    return lk.compare_crops(_crops(spark, data_dir), a, b)


# Display transforms --------------------------------------------------------

def display_labels_job(spark, data_dir):
    return dp.display_labels(_crops(spark, data_dir))


def round_measure_job(spark, data_dir):
    return dp.round_measure(_crops(spark, data_dir))


def minmax_scale_job(spark, data_dir, flat=0.0):
    return dp.scale_column(_crops(spark, data_dir), "rainfall_mm", flat)


def finite_or_null_job(spark, data_dir):
    survey = read_table(spark, data_dir, "field_survey")
    return dp.finite_columns(survey, "survey_id", ["plot_area_ha", "ec_ds_m", "moisture_pct"])


def ph_band_job(spark, data_dir):
    return dp.state_ph_bands(_crops(spark, data_dir))


def compact_number_job(spark, data_dir):
    return dp.state_area_compact(_crops(spark, data_dir))


def convert_units_job(spark, data_dir):
    return dp.convert_units(_crops(spark, data_dir))


def scatter_sample_job(spark, data_dir, selection=None, x="rainfall_mm", n=400, seed=42):
    return dp.scatter_sample(_crops(spark, data_dir), selection, x, n, seed)


# Profiling of an uploaded table ----------------------------------------------

def _survey(spark, data_dir):
    return read_table(spark, data_dir, "field_survey")


def drop_empty_columns_job(spark, data_dir):
    return pf.drop_empty_columns(_survey(spark, data_dir))


def column_profile_job(spark, data_dir):
    return pf.column_profile(_survey(spark, data_dir))


def table_summary_job(spark, data_dir):
    return pf.table_summary(_survey(spark, data_dir))


def numeric_profile_job(spark, data_dir):
    return pf.numeric_profile(_survey(spark, data_dir))


def approx_numeric_profile_job(spark, data_dir):
    return pf.approx_numeric_profile(_survey(spark, data_dir))


def approx_column_profile_job(spark, data_dir):
    return pf.approx_column_profile(_survey(spark, data_dir))


def datetime_profile_job(spark, data_dir):
    return pf.datetime_profile(_survey(spark, data_dir))


def top_values_job(spark, data_dir, k=5):
    return pf.top_values(_survey(spark, data_dir), k)


def category_counts_job(spark, data_dir):
    return pf.category_counts(_survey(spark, data_dir))


def histograms_job(spark, data_dir):
    return pf.histograms(_survey(spark, data_dir))


def correlation_matrix_job(spark, data_dir):
    return pf.correlation_matrix(_survey(spark, data_dir))


def preview_rows_job(spark, data_dir, n=15):
    return pf.preview_rows(_survey(spark, data_dir), "survey_id", n)


# Loading the raw crop drop -----------------------------------------------------

def _raw_drop(spark, data_dir):
    return read_table(spark, data_dir, "crop_csv")


def load_crop_csv_job(spark, data_dir, table_dir=None):
    """Clean the raw drop into a stored table (a fresh folder under the shared
    folder unless ``table_dir`` is given) and return the stored rows."""
    path = table_dir or new_work_path(spark, "crop_data")
    csv.load_crop_csv(_raw_drop(spark, data_dir), path)
    return csv.read_crop_table(spark, path).select(*CLEAN_COLUMNS)


def cleaning_audit_job(spark, data_dir):
    return csv.cleaning_audit(_raw_drop(spark, data_dir))


def bootstrap_crop_table_job(spark, data_dir):
    return csv.bootstrap_crop_table(spark, table_path(data_dir, "crop_data"),
                                    lambda: _raw_drop(spark, data_dir))


# Weather ---------------------------------------------------------------------

def decode_weather_job(spark, data_dir):
    return wx.decode_weather(read_table(spark, data_dir, "weather_readings"))


# Assistant messages --------------------------------------------------------------

def _messages(spark, data_dir):
    return read_table(spark, data_dir, "chat_messages")


def _tagged(spark, data_dir):
    return msg.tag_messages(_messages(spark, data_dir), _crops(spark, data_dir))


def validate_messages_job(spark, data_dir):
    return msg.validate_messages(_messages(spark, data_dir))


def extract_entities_job(spark, data_dir):
    validated = msg.validate_messages(_messages(spark, data_dir))
    return msg.extract_entities(validated, _crops(spark, data_dir)).select("message_id", "crops", "states")


def classify_intent_job(spark, data_dir):
    return _tagged(spark, data_dir).select("message_id", "intent", "crops", "states")


def _answered(spark, data_dir, answer):
    """Tag and answer the stored messages from one reading of the crop table."""
    lookups = msg.MessageLookups(_crops(spark, data_dir))
    return answer(msg.tag_messages(_messages(spark, data_dir), lookups), lookups)


def answer_best_crop_job(spark, data_dir):
    return _answered(spark, data_dir, msg.answer_best_crop)


def answer_compare_job(spark, data_dir):
    return _answered(spark, data_dir, msg.answer_compare)


def answer_top_states_job(spark, data_dir):
    return _answered(spark, data_dir, msg.answer_top_states)


def answer_yield_stats_job(spark, data_dir):
    return _answered(spark, data_dir, msg.answer_yield_stats)


def answer_show_data_job(spark, data_dir):
    return msg.answer_show_data(_tagged(spark, data_dir))


def answer_messages_job(spark, data_dir, table_dir=None):
    """Answer the whole message log and store the answers as a table; returns the stored rows."""
    path = table_dir or new_work_path(spark, "answers")
    msg.answer_messages(_messages(spark, data_dir), _crops(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Crop recommendation ---------------------------------------------------------------

def _bundle_dir(spark, data_dir):
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "agrilens-models", key)


def _bundle(spark, data_dir):
    """The models saved for these tables; raises ``ModelBundleMissing`` before the training job has run."""
    return rc.load_bundle(spark, _bundle_dir(spark, data_dir))


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "recommendation_requests")


def encode_labels_job(spark, data_dir):
    return rc.encode_labels(_crops(spark, data_dir))


def split_train_test_job(spark, data_dir):
    rows = _crops(spark, data_dir).where("crop IS NOT NULL").select("id", "crop")
    return rc.split_train_test(rows, "id", "crop").select("id", "crop", "split")


def class_weights_job(spark, data_dir):
    return rc.class_weights(_crops(spark, data_dir))


def crop_profiles_job(spark, data_dir):
    return rc.crop_profiles(_crops(spark, data_dir))


def train_crop_models_job(spark, data_dir, bundle_dir=None):
    """Train both models, save the bundle, and return the training summary row."""
    bundle = rc.train_crop_models(_crops(spark, data_dir))
    rc.save_bundle(bundle, bundle_dir or _bundle_dir(spark, data_dir))
    return rc.training_summary(bundle)


def evaluate_models_job(spark, data_dir):
    """Score the saved models on the hold-out rows they were trained without."""
    bundle = _bundle(spark, data_dir)
    return rc.evaluate_models(bundle, rc.held_out_rows(_crops(spark, data_dir), bundle))


def validate_inputs_job(spark, data_dir):
    return rc.validate_inputs(_requests(spark, data_dir))


def predict_crop_job(spark, data_dir):
    valid = rc.validate_inputs(_requests(spark, data_dir)).where("valid")
    return rc.predict_crop(_bundle(spark, data_dir), valid)


def predict_yield_job(spark, data_dir):
    bundle = _bundle(spark, data_dir)
    valid = rc.validate_inputs(_requests(spark, data_dir)).where("valid")
    return rc.predict_yield(bundle, rc.with_predicted_crop(bundle, valid))


def explain_recommendation_job(spark, data_dir, crop="rice"):
    valid = rc.validate_inputs(_requests(spark, data_dir)).where("valid")
    with_crop = valid.withColumn("crop", F.lit(crop))
    return rc.explain_recommendation(with_crop, rc.crop_profiles(_crops(spark, data_dir)))


def batch_recommend_job(spark, data_dir, table_dir=None):
    """Score every stored form with the saved models and store the scores; returns the stored rows."""
    bundle = _bundle(spark, data_dir)
    path = table_dir or new_work_path(spark, "recommendations")
    rc.score_requests(bundle, _requests(spark, data_dir), _crops(spark, data_dir)) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def yield_backtest_job(spark, data_dir, test_year=None):
    return rc.yield_backtest(_crops(spark, data_dir), test_year)


def recommender_drift_job(spark, data_dir):
    return ol.recommender_drift(_requests(spark, data_dir), _crops(spark, data_dir))


def yield_gap_job(spark, data_dir):
    return ol.yield_gap(_crops(spark, data_dir))


def weather_risk_alerts_job(spark, data_dir, limit=3.0, table_dir=None):
    """Store the alerts for the records of a new drop."""
    fresh = csv.clean_crop_data(read_table(spark, data_dir, "crop_csv"))
    return _written(spark, ol.weather_risk_alerts(fresh, _crops(spark, data_dir), limit), "weather-alerts", table_dir)


def merge_crop_csv_job(spark, data_dir, table_dir=None):
    """Merge a drop into the stored records; returns the merged records without ids."""
    merged = mg.merge_crop_csv(_crops(spark, data_dir), read_table(spark, data_dir, "crop_csv"),
                               table_dir or new_work_path(spark, "crop-table"))
    merged.unplaced.write.parquet(new_work_path(spark, "crop-unplaced"))
    return merged.table.drop("id")


# Reports and the dashboard ---------------------------------------------------------

def filtered_insights_job(spark, data_dir, selection=None):
    return rp.filtered_insights(_crops(spark, data_dir), selection)


def summary_report_job(spark, data_dir, selection=None):
    return rp.summary_report(_crops(spark, data_dir), selection)


def report_caption_job(spark, data_dir):
    """Caption texts and stamps of every requested report."""
    return rp.report_captions(read_table(spark, data_dir, "report_requests"))


def chart_series_json_job(spark, data_dir, selection=None, out_dir=None):
    """The yearly series document; also written as a JSON text file."""
    payload = rp.chart_series(_crops(spark, data_dir), selection)
    rp.write_chart_series(payload, out_dir or new_work_path(spark, "yield_trend_json"))
    return payload


def dashboard_refresh_job(spark, data_dir, selection=None):
    return db.dashboard_refresh(_crops(spark, data_dir), selection)


def _written(spark, rows, name, table_dir=None):
    """Write a result as a table in a fresh folder, unless one is named, and return the stored rows."""
    path = table_dir or new_work_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def dashboard_cells_job(spark, data_dir, table_dir=None):
    """Store the cells that repeated dashboard refreshes read instead of the records."""
    return _written(spark, bt.dashboard_cells(_crops(spark, data_dir)), "dashboard-cells", table_dir)


def state_dashboards_job(spark, data_dir, table_dir=None):
    """Store the drill-down panels of every state."""
    return _written(spark, bt.state_dashboards(_crops(spark, data_dir)), "state-dashboards", table_dir)


def report_batch_job(spark, data_dir, table_dir=None):
    """Fill and store every requested report."""
    requests = read_table(spark, data_dir, "report_requests")
    return _written(spark, bt.report_batch(requests, _crops(spark, data_dir)), "reports", table_dir)


# Streams ---------------------------------------------------------------------------

def _stream_paths(spark, name):
    base = new_work_path(spark, name)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def weather_stream_decode_job(spark, data_dir, sink=None, checkpoint=None):
    source = st.as_stream_source(table_path(data_dir, "weather_readings"))
    s, c = _stream_paths(spark, "weather-stream")
    return st.weather_stream_decode(spark, source, st.table_schema(spark, source), sink or s, checkpoint or c)


def crop_csv_stream_ingest_job(spark, data_dir, sink=None, checkpoint=None):
    source = st.as_stream_source(table_path(data_dir, "crop_csv"))
    schema = st.text_schema(st.table_schema(spark, source).fieldNames())
    s, c = _stream_paths(spark, "crop-csv-stream")
    return st.crop_csv_stream_ingest(spark, source, schema, sink or s, checkpoint or c)


def dashboard_cells_stream_job(spark, data_dir, sink=None, checkpoint=None):
    source = st.as_stream_source(table_path(data_dir, "crop_csv"))
    schema = st.text_schema(st.table_schema(spark, source).fieldNames())
    s, c = _stream_paths(spark, "dashboard-cells-stream")
    return st.dashboard_cells_stream(spark, source, schema, _crops(spark, data_dir), sink or s, checkpoint or c)


def assistant_usage_stream_job(spark, data_dir, sink=None, checkpoint=None):
    source = st.as_stream_source(table_path(data_dir, "chat_redeliveries"))
    s, c = _stream_paths(spark, "assistant-usage-stream")
    return st.assistant_usage_stream(spark, source, st.table_schema(spark, source), _crops(spark, data_dir),
                                     sink or s, checkpoint or c)


def message_stream_answers_job(spark, data_dir, sink=None, checkpoint=None):
    source = st.as_stream_source(table_path(data_dir, "chat_messages"))
    s, c = _stream_paths(spark, "message-stream")
    return st.message_stream_answers(spark, source, st.table_schema(spark, source), _crops(spark, data_dir),
                                     sink or s, checkpoint or c)


def recommendation_stream_job(spark, data_dir, sink=None, checkpoint=None):
    source = st.as_stream_source(table_path(data_dir, "recommendation_requests"))
    s, c = _stream_paths(spark, "recommendation-stream")
    return st.recommendation_stream(spark, source, st.table_schema(spark, source), _crops(spark, data_dir),
                                    _bundle_dir(spark, data_dir), sink or s, checkpoint or c)


# Workbooks -------------------------------------------------------------------------

def export_workbooks_job(spark, data_dir, by="state_name", selection=None, out_dir=None):
    """Write the selected records as one workbook per state (more for very large states)."""
    return wb.export_workbooks(_crops(spark, data_dir), out_dir or new_work_path(spark, "workbooks"), by, selection)


def export_csv_job(spark, data_dir, selection=None, out_dir=None):
    """Write the selected records as CSV with display headers; returns the exported rows."""
    path = out_dir or new_work_path(spark, "export_csv")
    wb.export_csv(_crops(spark, data_dir), path, selection)
    return spark.read.option("header", True).csv(path)
