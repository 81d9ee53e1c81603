"""DuckDB reference queries for the delivery jobs, used as expected results in tests."""

from foldstack.plans.sql import CAR_MISSING_TOKENS_SQL, present, parse_boolean_sql

_FIELD = '"(?:[^"]|"")*"|[^",]*'

_FIELDS = f"""
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)] END AS fields
    FROM (SELECT DISTINCT * FROM csv_lines WHERE line_text <> '')),
fields AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM lines)"""

_IS_BIGINT = (
    "(regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL)"
)
_IS_DOUBLE = "regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')"

# One row per field, with its column name and data type, for car lines that have exactly 26 fields.
CAR_FIELDS = f"""{_FIELDS},
car_fields AS (
    SELECT file_name, line_no, place, column_name, data_type, {present("field", CAR_MISSING_TOKENS_SQL)} AS value
    FROM fields JOIN information_schema.columns ON table_name = 'cars' AND ordinal_position = place + 1
    WHERE starts_with(file_name, 'cars_') AND line_no <> 1 AND width = 26)"""

_JUDGED_CARS = f"""{CAR_FIELDS},
faults AS (
    SELECT file_name, line_no, arg_min(column_name, place) AS column_name
    FROM car_fields
    WHERE CASE data_type WHEN 'BIGINT' THEN value IS NULL OR NOT {_IS_BIGINT} WHEN 'DOUBLE' THEN NOT {_IS_DOUBLE} END
    GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> 26 THEN 'field_count'
        WHEN column_name IS NOT NULL THEN 'type' END AS reason
    FROM lines LEFT JOIN faults USING (file_name, line_no)
    WHERE starts_with(file_name, 'cars_') AND line_no <> 1)"""

CAR_CSV_VALIDATION = f"""
WITH {_JUDGED_CARS}
SELECT file_name, line_no, reason, column_name, line_text FROM judged WHERE reason IS NOT NULL
"""

CAR_CSV_INGEST = f"""
WITH {_JUDGED_CARS},
good AS MATERIALIZED (
    SELECT file_name, line_no, [{present("field", CAR_MISSING_TOKENS_SQL)} FOR field IN fields] AS f
    FROM judged
    WHERE reason IS NULL)
SELECT file_name, line_no, f[1]::BIGINT AS symboling, f[2]::DOUBLE AS normalized_losses, f[3] AS make,
    f[4] AS fuel_type, f[5] AS aspiration, f[6] AS num_of_doors, f[7] AS body_style, f[8] AS drive_wheels,
    f[9] AS engine_location, f[10]::DOUBLE AS wheel_base, f[11]::DOUBLE AS length, f[12]::DOUBLE AS width,
    f[13]::DOUBLE AS height, f[14]::DOUBLE AS curb_weight, f[15] AS engine_type, f[16] AS num_of_cylinders,
    f[17]::DOUBLE AS engine_size, f[18] AS fuel_system, f[19]::DOUBLE AS bore, f[20]::DOUBLE AS stroke,
    f[21]::DOUBLE AS compression_ratio, f[22]::DOUBLE AS horsepower, f[23]::DOUBLE AS peak_rpm,
    f[24]::DOUBLE AS city_mpg, f[25]::DOUBLE AS highway_mpg, f[26]::DOUBLE AS price
FROM good
"""

_APPLICATION_FIELDS = f"""{_FIELDS},
headings AS (
    SELECT file_name, width, place, field AS heading
    FROM fields
    WHERE starts_with(file_name, 'applications_') AND line_no = 1),
records AS (SELECT file_name, line_no, width, place, {present("field")} AS value FROM fields WHERE line_no <> 1)"""

APPLICATION_CSV_SCHEMAS = f"""
WITH {_APPLICATION_FIELDS}
SELECT file_name, place::INT AS column_no, heading AS column_name,
    CASE WHEN heading = 'date' THEN 'timestamp'
        WHEN count(value) = 0 THEN 'empty'
        WHEN count({parse_boolean_sql("value")}) = count(value) THEN 'boolean'
        WHEN count(*) FILTER ({_IS_BIGINT}) = count(value) THEN 'bigint'
        WHEN count(*) FILTER ({_IS_DOUBLE}) = count(value) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(line_no) AS records, count(line_no) - count(value) AS missing
FROM headings LEFT JOIN records USING (file_name, width, place)
GROUP BY file_name, place, heading
"""

_CONVERSIONS = {
    "text": "value",
    "flag": parse_boolean_sql("value"),
    "whole": f"CASE WHEN {_IS_BIGINT} THEN try_cast(value AS BIGINT) END",
    "number": f"CASE WHEN {_IS_DOUBLE} THEN try_cast(value AS DOUBLE) END",
    "date": """CASE WHEN value NOT LIKE '0000%' AND length(value) IN (10, 19)
        AND starts_with(strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), value)
        THEN try_cast(value AS TIMESTAMP) END""",
}
_HEADINGS = {
    "SK_ID_CURR": "whole",
    "NAME_CONTRACT_TYPE": "text",
    "CODE_GENDER": "flag",
    "FLAG_OWN_CAR": "flag",
    "CNT_CHILDREN": "whole",
    "AMT_INCOME_TOTAL": "number",
    "AMT_CREDIT": "number",
    "ORGANIZATION_TYPE": "text",
    "DAYS_EMPLOYED": "whole",
    "EXT_SOURCE_1": "number",
    "EMERGENCYSTATE_MODE": "flag",
    "LEGACY_RATING": "number",
    "date": "date",
}


def _value_by_header_sql(heading: str, value: str) -> str:
    return f"first({value} ORDER BY place) FILTER (heading = '{heading}')"


_TYPED = ", ".join(
    f"{_value_by_header_sql(header, _CONVERSIONS[data_type])} AS {'applied_at' if data_type == 'date' else header.lower()}"
    for header, data_type in _HEADINGS.items()
)
_ALL_FIT = " AND ".join(
    f"({_value_by_header_sql(header, 'value')} IS NULL OR {_value_by_header_sql(header, _CONVERSIONS[data_type])} IS NOT NULL)"
    for header, data_type in _HEADINGS.items()
)

APPLICATION_CSV_INGEST = f"""
WITH {_APPLICATION_FIELDS}
SELECT file_name, line_no, {_TYPED}
FROM headings JOIN records USING (file_name, width, place)
GROUP BY file_name, line_no
HAVING {_ALL_FIT}
"""

DESCRIBE_COLUMNS = """
SELECT column_name, left(table_file, -4) AS table_name, description, table_name || ' - ' || description AS entry
FROM column_dictionary
WHERE column_name IN ('DAYS_TERMINATION', 'AMT_CREDIT')
"""
