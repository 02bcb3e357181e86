"""Sources and sinks: declared-schema feed readers, file and JDBC writers."""

from starledger.sources.readers import (
    Catalogues,
    FeedError,
    Feeds,
    bind_by_name,
    input_folder,
    load_catalogues,
    load_feeds,
    read_csv,
    read_dated,
    read_input,
    read_json,
    read_table,
    read_tier,
)
from starledger.sources.sinks import (
    WRITE_FORMATS,
    check_format,
    read_jdbc,
    read_partitioned,
    read_saved,
    save_table,
    write_jdbc,
)

__all__ = [
    "WRITE_FORMATS",
    "Catalogues",
    "FeedError",
    "Feeds",
    "bind_by_name",
    "check_format",
    "input_folder",
    "load_catalogues",
    "load_feeds",
    "read_csv",
    "read_dated",
    "read_input",
    "read_jdbc",
    "read_json",
    "read_partitioned",
    "read_saved",
    "read_table",
    "read_tier",
    "save_table",
    "write_jdbc",
]
