"""Writers: catalog tables and views, files, JDBC, HTTP endpoints and topics."""

from riverbank.sinks.http import post_json_rows
from riverbank.sinks.tables import (
    append_by_month,
    append_table,
    create_monthly_table,
    publish_lasting_view,
    publish_table,
    publish_view,
    register_files_view,
    replace_month,
    replace_table_from,
    select_sql,
    table_exists,
)
from riverbank.sinks.topics import publish_messages, stream_messages

__all__ = [
    "append_by_month",
    "append_table",
    "create_monthly_table",
    "post_json_rows",
    "publish_lasting_view",
    "publish_messages",
    "publish_table",
    "publish_view",
    "register_files_view",
    "replace_month",
    "replace_table_from",
    "select_sql",
    "stream_messages",
    "table_exists",
]
