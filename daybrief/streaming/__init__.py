"""Tables updated incrementally from a stream or from scheduled batch loads.

App events can arrive a week late and must still be counted, so no watermarks are used. Per-user state is stored in
Parquet alongside each table, where old dates add no processing cost until a late-arriving row affects them.
"""
