"""Shared fragments of the DuckDB reference SQL used by the tests.

Each fragment is plain SQL over the tables registered as views under their own
names. The queries built from them state results in the simplest form - all-pairs
joins, dense grids - so they check the distributed rewrites independently.
"""

# Finite decimal number: optional sign, digits with optional fraction, no exponent.
NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def point_fields(col: str) -> str:
    """SQL for the two trimmed fields of a point text, as f0 / f1 aliases prefixed."""
    stripped = f"translate({col}, '()', '')"
    return f"trim(split_part({stripped}, ',', 1)), trim(split_part({stripped}, ',', 2))"


def point_lon(col: str) -> str:
    f0 = f"trim(split_part(translate({col}, '()', ''), ',', 1))"
    f1 = f"trim(split_part(translate({col}, '()', ''), ',', 2))"
    return (
        f"CASE WHEN regexp_full_match({f0}, '{NUMBER_RE}') AND regexp_full_match({f1}, '{NUMBER_RE}') "
        f"THEN CAST({f0} AS DOUBLE) END"
    )


def point_lat(col: str) -> str:
    f0 = f"trim(split_part(translate({col}, '()', ''), ',', 1))"
    f1 = f"trim(split_part(translate({col}, '()', ''), ',', 2))"
    return (
        f"CASE WHEN regexp_full_match({f0}, '{NUMBER_RE}') AND regexp_full_match({f1}, '{NUMBER_RE}') "
        f"THEN CAST({f1} AS DOUBLE) END"
    )


def parse_time(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{TIME_RE}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"


def cell(col: str) -> str:
    """floor(value / 0.01) with a double divisor."""
    return f"CAST(floor({col} / CAST(0.01 AS DOUBLE)) AS INTEGER)"


# Every trip row with a well-formed pickup point and time, with its cell.
VALID_PICKUPS = f"""
parsed AS (
  SELECT *, {point_lon('pickup_point')} AS lon, {point_lat('pickup_point')} AS lat,
         {parse_time('pickup_time')} AS ts
  FROM trip_points
),
valid AS (
  SELECT *, {cell('lon')} AS x, {cell('lat')} AS y, CAST(dayofmonth(ts) AS INTEGER) AS z
  FROM parsed WHERE lon IS NOT NULL AND ts IS NOT NULL
)"""


def gi_star_sql(counts: str, n_cells: int, radius: int = 1, keys: tuple[str, ...] = (), axes=("x", "y", "z")) -> str:
    """CTEs m (moments) and scored (x, y, z, w, l, getis_ord) over a counts CTE, all-pairs form."""
    key_sel = "".join(f"{k}, " for k in keys)
    a_keys = "".join(f"a.{k}, " for k in keys)
    join_keys = "".join(f" AND a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    m_join = " AND ".join(f"nb.{k} IS NOT DISTINCT FROM m.{k}" for k in keys) or "TRUE"
    band = " AND ".join(f"b.{a} BETWEEN a.{a} - {radius} AND a.{a} + {radius}" for a in axes)
    ax = ", ".join(axes)
    a_ax = ", ".join(f"a.{a}" for a in axes)
    nb_ax = ", ".join(f"nb.{a}" for a in axes)
    group = f"GROUP BY {key_sel}" if keys else ""
    return f"""
m AS (
  SELECT {key_sel}sum(cnt)::DOUBLE / {n_cells} AS mean,
         CASE WHEN sum(cnt::HUGEINT * cnt)::DOUBLE / {n_cells} - (sum(cnt)::DOUBLE / {n_cells}) ^ 2 > 0
              THEN sqrt(sum(cnt::HUGEINT * cnt)::DOUBLE / {n_cells} - (sum(cnt)::DOUBLE / {n_cells}) ^ 2) END AS s
  FROM {counts} {group.rstrip(', ')}
),
nb AS (
  SELECT {a_keys}{a_ax}, count(*) AS w, sum(b.cnt) AS l
  FROM {counts} a JOIN {counts} b ON {band}{join_keys}
  GROUP BY ALL
),
scored AS (
  SELECT {''.join(f'nb.{k}, ' for k in keys)}{nb_ax}, w, l,
         CASE WHEN s > 0 AND w < {n_cells}
              THEN (l - w * mean) / (s * sqrt(({n_cells}.0 * w - w * w) / ({n_cells}.0 - 1))) END AS getis_ord
  FROM nb JOIN m ON {m_join}
)"""
