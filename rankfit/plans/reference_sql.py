"""Building blocks for the reference SQL kept beside each job (DuckDB dialect).

The jobs' reference queries state in plain SQL what each job returns, over the same
tables registered as views under their names.  Tests run them in DuckDB and compare
with the Spark results.  The two loops (PageRank rounds and descent epochs) are
recursive common table expressions that carry a round counter.
"""

from __future__ import annotations


def pagerank_sql(edges_sql: str, rounds: int = 50, keys: tuple[str, ...] = (), tail: str | None = None) -> str:
    """Ranks after ``rounds`` rounds of the project's PageRank over ``edges_sql``
    (columns ``keys.., src, dst``).  ``tail`` is the final query over the CTEs
    ``ranks(keys.., node, rank)``, ``walk(round, keys.., node, rank)`` and ``edges``."""
    tail = tail or f"SELECT {''.join(f'{x}, ' for x in keys)}node, rank FROM ranks"
    k = "".join(f"{x}, " for x in keys)
    ek = "".join(f"e.{x}, " for x in keys)
    rk = "".join(f"r.{x}, " for x in keys)
    join_keys = "".join(f" AND w.{x} = r.{x}" for x in keys)
    return f"""
WITH RECURSIVE edges AS ({edges_sql}),
deg AS (SELECT {k}src, count(*) AS deg FROM edges GROUP BY {k}src),
w AS (
  SELECT {ek}e.src, e.dst, count(*)::DOUBLE / any_value(d.deg) AS weight
  FROM edges e JOIN deg d USING ({k}src) GROUP BY {ek}e.src, e.dst
),
walk(round, {k}node, rank) AS (
  SELECT 0, {k}src, 1.0::DOUBLE FROM deg
  UNION ALL
  SELECT r.round + 1, {rk.replace('r.', 'w.')}w.dst, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank * w.weight)
  FROM walk r JOIN w ON w.src = r.node{join_keys}
  WHERE r.round < {rounds}
  GROUP BY r.round, {rk.replace('r.', 'w.')}w.dst
),
ranks AS (SELECT {k}node, rank FROM walk WHERE round = {rounds})
{tail}"""


def descent_sql(points_sql: str, dims: int, epochs: int, step_size: float, select: str | None = None) -> str:
    """Weights after each epoch 0..epochs of batch gradient descent from zeros over
    ``points_sql`` (columns ``label``, ``x0..x{dims-1}``, bias included); the default
    result is ``(idx, weight)`` after the last epoch."""
    ws = ", ".join(f"w{j}" for j in range(dims))
    zeros = ", ".join("0.0::DOUBLE" for _ in range(dims))
    dot = " + ".join(f"t.w{j} * p.x{j}" for j in range(dims))
    updates = ",\n    ".join(
        f"t.w{j} - ({step_size!r}::DOUBLE / m.m) * sum(2.0 * ({dot} - p.label) * p.x{j})" for j in range(dims)
    )
    final = select or (
        f"SELECT j.idx, CASE j.idx {' '.join(f'WHEN {j} THEN w{j}' for j in range(dims))} END AS weight "
        f"FROM trace, range({dims}) j(idx) WHERE epoch = {epochs}"
    )
    return f"""
WITH RECURSIVE points AS ({points_sql}),
m AS (SELECT count(*)::DOUBLE AS m FROM points),
trace(epoch, {ws}) AS (
  SELECT 0, {zeros}
  UNION ALL
  SELECT t.epoch + 1,
    {updates}
  FROM trace t, points p, m
  WHERE t.epoch < {epochs}
  GROUP BY t.epoch, {', '.join(f't.w{j}' for j in range(dims))}, m.m
)
{final}"""
