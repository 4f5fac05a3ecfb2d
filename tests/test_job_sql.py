"""Each job against its check SQL, on the sf0.01 tables and on the small
tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from indexlab.plans import coded, composition, indices, outputs, quarantine, vintages, workbook
from indexlab.streaming import ingest
from tests.compare import assert_close_by_key, assert_same, duck

CASES = [
    (coded.normalize_period_job, coded.NORMALIZED_PERIODS_SQL),
    (coded.period_calendar, coded.PERIOD_CALENDAR_SQL),
    (coded.clean_value_job, coded.CLEAN_VALUES_SQL),
    (coded.unit_label_job, coded.UNIT_LABELS_SQL),
    (coded.exclude_codes, coded.WITHOUT_EXCLUDED_CODES_SQL),
    (coded.frequency_presence, coded.FREQUENCY_PRESENCE_SQL),
    (coded.unit_presence, coded.UNIT_PRESENCE_SQL),
    (coded.prefer_monthly, coded.MONTHLY_PREFERRED_SQL),
    (coded.prefer_price_unit, coded.PRICE_UNIT_PREFERRED_SQL),
    (coded.select_coded_series, coded.SELECTED_SERIES_SQL),
    (coded.indicator_catalogue, coded.INDICATOR_CATALOGUE_SQL),
    (coded.commodity_attributes, coded.COMMODITY_ATTRIBUTES_SQL),
    (coded.unit_attributes, coded.UNIT_ATTRIBUTES_SQL),
    (coded.dataset_provenance, coded.DATASET_PROVENANCE_SQL),
    (coded.decoded_observations, coded.DECODED_OBSERVATIONS_SQL),
    (coded.base_year_mean, coded.BASE_YEAR_MEANS_SQL),
    (coded.rebase_index, coded.INDEX_2010_SQL),
    (coded.yoy_change, coded.YEAR_ON_YEAR_SQL),
    (coded.add_measures, coded.MEASURES_SQL),
    (coded.yoy_reconciliation, coded.YOY_MISMATCHES_SQL),
    (coded.observation_snapshot, coded.CATALOGUED_SNAPSHOT_SQL),
    (coded.coded_prices, coded.CODED_PRICES_SQL),
    (workbook.workbook_prices, workbook.WORKBOOK_PRICES_SQL),
    (outputs.combined_prices, outputs.COMBINED_PRICES_SQL),
    (outputs.series_metadata, outputs.SERIES_METADATA_SQL),
    (composition.item_crosswalk, composition.CROSSWALK_SQL),
    (composition.tagged_edges, composition.TAGGED_EDGES_SQL),
    (composition.ancestor_shares, composition.ANCESTOR_SHARES_SQL),
    (composition.downward_paths, composition.DOWNWARD_PATHS_SQL),
    (composition.descendant_levels, composition.DESCENDANT_LEVELS_SQL),
    (composition.index_composition, composition.INDEX_COMPOSITION_SQL),
    (composition.descendant_levels_full_depth, composition.FULL_DEPTH_DESCENDANTS_SQL),
    (workbook.clean_unit, workbook.SHEET_UNITS_SQL),
    (workbook.price_sheet_columns, workbook.PRICE_COLUMNS_SQL),
    (workbook.index_sheet_headers, workbook.INDEX_HEADERS_SQL),
    (workbook.header_lookup, workbook.HEADER_LOOKUP_SQL),
    (workbook.price_header_reconciliation, workbook.HEADER_RECONCILIATION_SQL),
    (workbook.price_header_check, workbook.UNCODED_PRICE_HEADERS_SQL),
    (workbook.index_header_check, workbook.UNCODED_INDEX_HEADERS_SQL),
    (workbook.price_sheet_panel, workbook.PRICE_PANEL_SQL),
    (workbook.index_sheet_panel, workbook.INDEX_PANEL_SQL),
    (outputs.inferred_node_metadata, outputs.INFERRED_NODES_SQL),
    (outputs.wb_definition_lookup, outputs.WB_DEFINITIONS_BY_ITEM_SQL),
    (outputs.csv_round_trip, outputs.DEFINITIONS_SQL),
    (ingest.observation_stream_ingest, ingest.LATEST_ROWS_SQL),
    (coded.observation_revisions, coded.REVISIONS_SQL),
    (coded.series_coverage, coded.SERIES_COVERAGE_SQL),
    (composition.sibling_weight_sums, composition.SIBLING_WEIGHT_SUMS_SQL),
    (indices.composition_comparison, indices.COMPONENT_SHARES_SQL),
    (quarantine.observation_quarantine, quarantine.REJECTED_OBSERVATIONS_SQL),
    (vintages.price_vintages, vintages.PRICE_VINTAGES_SQL),
    (outputs.refresh_publisher_prices, outputs.REFRESHED_PRICES_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, folder, job, sql):
    path, con = folder
    assert_same(job(spark, path), con, sql)


#: Jobs that average in stages, with the number of leading key columns.
KEYED = [
    (outputs.annual_averages, outputs.ANNUAL_AVERAGES_SQL, 6),
    (outputs.publisher_comparison, outputs.PUBLISHER_COMPARISON_SQL, 4),
    (indices.index_change_drivers, indices.INDEX_CHANGE_DRIVERS_SQL, 4),
]


@pytest.mark.parametrize("job,sql,nkeys", KEYED, ids=[c[0].__name__ for c in KEYED])
def test_averaging_job_matches_its_sql(spark, folder, job, sql, nkeys):
    path, con = folder
    assert_close_by_key(job(spark, path), con, sql, nkeys)
