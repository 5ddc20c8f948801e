"""Sources and sinks: raw tables, landing-area CSV objects, stored layers and exports."""

from rentgrid.sources.tables import LISTING_COLUMNS, RAW_TABLES, RawInputs, load_raw_inputs, read_table

__all__ = ["LISTING_COLUMNS", "RAW_TABLES", "RawInputs", "load_raw_inputs", "read_table"]
