"""DuckDB expressions shared by the queries' reference SQL."""


def _parse_date(expr: str, regex: str, date_format: str) -> str:
    matches_format = (
        f"regexp_full_match({expr}, '{regex}') AND NOT contains({expr}, '0000')"
    )
    return f"CASE WHEN {matches_format} THEN try_strptime({expr}, '{date_format}')::DATE END"


def parse_day_first(expr: str) -> str:
    return _parse_date(expr, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y")


def parse_month_first(expr: str) -> str:
    return _parse_date(expr, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")


def parse_iso_date(expr: str) -> str:
    return _parse_date(expr, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")


def month_label(date_expr: str) -> str:
    return f"left({date_expr}::VARCHAR, 7)"


def fill_empty(expr: str, fill_value: str) -> str:
    return f"coalesce(nullif({expr}, ''), '{fill_value}')"


def trimmed(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def normalized(expr: str) -> str:
    """Trim and uppercase ``expr``. DuckDB maps case per character, so the sharp s is expanded explicitly."""
    return f"upper(replace({trimmed(expr)}, 'ß', 'SS'))"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"
