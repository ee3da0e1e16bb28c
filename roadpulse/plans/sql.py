"""DuckDB fragments shared by the reference SQL of the batch jobs.

Each job's reference SQL states what the job returns over the stored
tables (registered as views under their table names); the tests run it
with DuckDB and compare.  The fragments mirror the parsing rules of
``roadpulse.functions``.
"""


def event_time_naive(c: str) -> str:
    """Strict ``yyyy-MM-dd HH:mm:ss`` (hour 24 allowed) as a naive UTC timestamp."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL "
        f"AND TRY_CAST(substr({c}, 12, 2) AS INT) <= 24 AND TRY_CAST(substr({c}, 15, 2) AS INT) <= 59 "
        f"AND TRY_CAST(substr({c}, 18, 2) AS INT) <= 59 "
        f"THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d') + to_seconds("
        f"TRY_CAST(substr({c}, 12, 2) AS BIGINT) * 3600 + TRY_CAST(substr({c}, 15, 2) AS BIGINT) * 60 "
        f"+ TRY_CAST(substr({c}, 18, 2) AS BIGINT)) END"
    )


def utc(naive: str) -> str:
    """A naive UTC timestamp as a zoned one."""
    return f"timezone('UTC', {naive})"


def strict_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def field(value: str, i: int) -> str:
    """Tab-separated field ``i`` (0-based); null when missing."""
    return f"string_split({value}, chr(9))[{i + 1}]"


def fields(value: str, date_name: str = "day", typed_speed: bool = True) -> str:
    names = [date_name, "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id"]
    out = []
    for i, n in enumerate(names):
        expr = field(value, i)
        if n == "speed" and typed_speed:
            expr = strict_int(expr)
        out.append(f"{expr} AS {n}")
    return ", ".join(out)


def n_fields(value: str) -> str:
    return f"len(string_split({value}, chr(9)))"


def reject_reason(value: str) -> str:
    sp = strict_int(field(value, 5))
    et = event_time_naive(field(value, 4))
    return (
        f"CASE WHEN {n_fields(value)} < 8 THEN 'fields' "
        f"WHEN {sp} IS NULL OR {sp} NOT BETWEEN 0 AND 259 THEN 'speed' "
        f"WHEN ({et}) IS NULL THEN 'time' END"
    )


def limit_of(settings: str) -> str:
    """First valid ``limit`` pair of a packed settings string, as ASCII digits."""
    first = (
        f"list_filter(string_split({settings}, '|'), lambda t: regexp_full_match(t, '[^=]*=[^=]+=*') "
        f"AND split_part(t, '=', 1) = 'limit')[1]"
    )
    val = f"regexp_extract({first}, '^[^=]*=([^=]+)', 1)"
    return f"CASE WHEN regexp_full_match({val}, '[0-9]+') THEN TRY_CAST({val} AS INTEGER) END"


FLOW_COLS = "day, monitor_id, camera_id, car, action_time, speed, road_id, area_id, time"
