"""DuckDB building blocks shared by the SQL statements that check the plans.

They state the decoding rules in plain SQL so each job can be checked against
an independent engine.  ``{col}`` is the BLOB column to decode.
"""

# Bytes that never occur in UTF-8 (C0, C1, F5..FF), each replaced by U+FFFD.
# Valid text decodes directly; only rows that fail take the byte-level path.
NEVER_UTF8_BYTES = "('C0','C1','F5','F6','F7','F8','F9','FA','FB','FC','FD','FE','FF')"

UTF8_TEXT = (
    "CASE WHEN {col} IS NULL THEN NULL "
    "WHEN try(decode({col})) IS NOT NULL THEN decode({col}) "
    "ELSE try(decode(unhex(array_to_string(list_transform(range(0, octet_length({col})), "
    "lambda i: CASE WHEN substr(hex({col}), 2 * i + 1, 2) IN " + NEVER_UTF8_BYTES + " "
    "THEN 'EFBFBD' ELSE substr(hex({col}), 2 * i + 1, 2) END), '')))) END"
)

PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"


def is_object(txt: str) -> str:
    return f"(CASE WHEN coalesce(json_valid({txt}), false) THEN json_type({txt}) = 'OBJECT' ELSE false END)"


def text_member(txt: str, name: str) -> str:
    return f"CASE WHEN json_type({txt}, '$.{name}') = 'VARCHAR' THEN json_extract_string({txt}, '$.{name}') END"


def int_member(txt: str, name: str) -> str:
    return (f"CASE WHEN json_type({txt}, '$.{name}') IN ('UBIGINT', 'BIGINT') "
            f"THEN try_cast(json_extract_string({txt}, '$.{name}') AS INTEGER) END")


def time_member(txt: str, name: str) -> str:
    s = text_member(txt, name)
    return (f"CASE WHEN regexp_full_match({s}, '{PLAIN_TIME[1:-1]}') "
            f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({s}, '{ISO_UTC_TIME[1:-1]}') "
            f"THEN try_cast(replace(replace({s}, 'T', ' '), 'Z', '') AS TIMESTAMP) END")


def misfit(txt: str, name: str, kind: str) -> str:
    """True when a present, non-null member does not fit its declared type."""
    t = f"json_type({txt}, '$.{name}')"
    present = f"({t} IS NOT NULL AND {t} <> 'NULL')"
    if kind == "int":
        return f"({present} AND {int_member(txt, name)} IS NULL)"
    if kind == "time":
        return f"({present} AND ({time_member(txt, name)}) IS NULL)"
    return f"({present} AND {t} <> 'VARCHAR')"


def decode_select(fields: list[tuple[str, str]], source: str, keep: list[str]) -> str:
    """SELECT decoding the value of ``source`` into typed ``fields``.

    ``fields`` pairs a name with 'text', 'int' or 'time'.  Adds ``corrupt``,
    ``unparseable`` and ``value_is_null`` as the Spark decoder does.
    """
    txt = "txt"
    cols = []
    for name, kind in fields:
        expr = {"text": text_member, "int": int_member, "time": time_member}[kind](txt, name)
        cols.append(f"CASE WHEN {is_object(txt)} THEN {expr} END AS {name}")
    bad = " OR ".join(misfit(txt, n, k) for n, k in fields) or "false"
    keep_sql = ", ".join(f'timezone(\'UTC\', "{k}") AS "{k}"' if k == "timestamp" else f'"{k}"' for k in keep)
    return (
        f"SELECT {keep_sql}, txt AS value_text, {', '.join(cols)}, "
        f"(CASE WHEN txt IS NULL THEN false WHEN NOT {is_object(txt)} THEN true ELSE ({bad}) END) AS corrupt, "
        f"(txt IS NOT NULL AND NOT {is_object(txt)}) AS unparseable, "
        f"(txt IS NULL) AS value_is_null "
        f"FROM (SELECT *, {UTF8_TEXT.format(col='value')} AS txt FROM {source}) AS s"
    )


VOTE_KINDS = [
    ("voter_id", "text"), ("voter_name", "text"), ("voter_age", "int"), ("voter_gender", "text"),
    ("email", "text"), ("phone", "text"), ("address", "text"), ("candidate_id", "text"),
    ("candidate_name", "text"), ("candidate_age", "int"), ("candidate_gender", "text"),
    ("party", "text"), ("image_url", "text"), ("voting_time", "time"), ("vote", "int"),
]
VOTER_KINDS = VOTE_KINDS[:7]

# Every vote message decoded, with its coordinates.
DECODED_VOTES = decode_select(VOTE_KINDS, "vote_messages", ["partition", "offset", "timestamp", "key"])
# Every voter message decoded, with its coordinates.
DECODED_VOTERS = decode_select(VOTER_KINDS, "voter_messages", ["partition", "offset", "timestamp", "key"])
