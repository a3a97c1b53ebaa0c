"""Shared DuckDB SQL fragments for the SQL statements that accompany the queries."""

from txnrisk.schema import FEATURES, FIELD_TYPES, FIELDS

RECORD_COLUMNS = ", ".join(FIELDS)
IS_VALID = (
    "coalesce("
    + " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)
    + ", false)"
)
BINARY_LABEL = "CASE WHEN label = 'white' THEN 0 ELSE 1 END"
TOTAL_INCOME = "coalesce(sum(income) FILTER (isfinite(income)), 0)"
FEATURE_LIST = "[" + ", ".join(f"{name}::DOUBLE" for name in FEATURES) + "]"
FEATURE_NAMES = str(list(FEATURES))

# Live alert condition and verdict columns. Both expect the ransomware probability in column p.
IS_ALERT = "(p::FLOAT::DOUBLE > 0.3::DOUBLE)"
VERDICT = f"CASE WHEN {IS_ALERT} THEN '⚠️ RANSOMWARE' ELSE '✅ SAFE' END AS status, p::FLOAT AS certainty"

DATED_FAMILY_RECORDS = """(
    SELECT * FROM (
        SELECT *, try(make_date(year, 1, 1) + (day - 1)) AS date
        FROM txn_records WHERE label <> 'white' AND year BETWEEN 1900 AND 9999
    ) WHERE year(date) = year
)"""


def _json_field_sql(name: str, data_type: str) -> str:
    text = f"(body ->> '$.{name}')"
    json_type = f"json_type(body, '$.{name}')"
    type_checks = {
        "string": f"{json_type} = 'VARCHAR'",
        "int": f"{json_type} IN ('BIGINT', 'UBIGINT')",
        "double": f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR {text} IN ('NaN', 'Infinity', '-Infinity')",
    }
    return f"CASE WHEN {type_checks[data_type]} THEN try_cast({text} AS {data_type}) END AS {name}"


DECODED_MESSAGES = f"""(
    SELECT *, {", ".join(_json_field_sql(name, data_type) for name, data_type in FIELD_TYPES.items())}
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS body FROM topic_messages)
)"""

CSV_CELLS = """(
    SELECT *, [
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS cells, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM csv_lines
    WHERE regexp_matches(line, '[^\\x00-\\x20]')
)"""


def csv_value_sql(cell: str, data_type: str) -> str:
    """Return SQL that casts a CSV cell to `data_type`, yielding null if the value is malformed."""
    if data_type == "string":
        return cell
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"
        if data_type == "double"
        else r"[+-]?\d+"
    )
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN try_cast({cell} AS {data_type}) END"


_CSV_FIELDS = (
    f"{csv_value_sql(f'cells[{i}]', FIELD_TYPES[name])} AS {name}"
    for i, name in enumerate(FIELDS, 1)
)
CSV_RECORDS = (
    f"(SELECT *, {', '.join(_CSV_FIELDS)} FROM {CSV_CELLS} WHERE NOT is_header)"
)


def tree_paths_sql(source: str, model: str) -> str:
    """Return SQL listing the decision path nodes for each distinct feature vector `x` in `source`."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT x, feature_scale, node_id, NULL::BIGINT AS parent_id
            FROM (SELECT DISTINCT {FEATURE_LIST} AS x, '{model}' AS model_name FROM {source} WHERE {IS_VALID})
            JOIN saved_models USING (model_name) JOIN forest_nodes USING (model_name)
            WHERE depth = 0
            UNION ALL
            SELECT x, feature_scale,
                   if(x[feature_index + 1] / feature_scale[feature_index + 1] <= threshold, left_id, right_id),
                   node_id
            FROM walk JOIN forest_nodes USING (node_id)
            WHERE feature_index >= 0
        )
        SELECT x, node_id, parent_id FROM walk
    )"""


def scored_rows_sql(source: str, model: str = "binary_current") -> str:
    """Return SQL that adds `raw_prediction`, `probability`, `prediction` and `p` to the valid rows of `source`."""
    return f"""(
        WITH votes AS (
            SELECT x, class, sum(share ORDER BY tree_id) AS votes, count(*) AS trees
            FROM {tree_paths_sql(source, model)} JOIN (
                SELECT node_id, tree_id, generate_subscripts(class_weights, 1) AS class,
                       unnest(class_weights) / list_sum(class_weights) AS share
                FROM forest_nodes WHERE feature_index = -1
            ) USING (node_id)
            GROUP BY x, class
        )
        SELECT *, probability[2] AS p,
               (list_position(probability, list_max(probability)) - 1)::DOUBLE AS prediction
        FROM (SELECT *, {FEATURE_LIST} AS x, {BINARY_LABEL} AS binary_label FROM {source} WHERE {IS_VALID})
        JOIN (
            SELECT x, list(votes ORDER BY class) AS raw_prediction,
                   list(votes / trees ORDER BY class) AS probability
            FROM votes GROUP BY x
        ) USING (x)
    )"""
