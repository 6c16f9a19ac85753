"""DuckDB SQL for question routing over the ``question_turns`` table."""

from __future__ import annotations


def _any(words) -> str:
    return "(" + " OR ".join(f"contains(x, '{w}')" for w in words) + ")"


ROUTE_QUESTIONS = f"""
WITH t AS (
  SELECT DISTINCT ON (conv_id, turn) conv_id, turn,
         regexp_replace(strip_accents(lower(text)), '^\\s+|\\s+$', '', 'g') AS x
  FROM question_turns
), c AS (
  SELECT conv_id, turn, x,
         nullif(regexp_extract(' ' || x || ' ', '[^\\p{{L}}\\p{{N}}_]([0-9a-f]{{32}})[^\\p{{L}}\\p{{N}}_]', 1), '') AS oid,
         CASE WHEN {_any(("menor", "menos", "baixo", "baixa"))} THEN 'low'
              WHEN {_any(("maior", "mais", "alto", "alta"))} THEN 'high' END AS dir
  FROM t
), r AS (
  SELECT *, CASE
      WHEN oid IS NOT NULL THEN 'order_lookup'
      WHEN {_any(("base de dados", "bases de dados", "dataset", "fonte dos dados", "fontes dos dados", "dados utilizados"))} THEN 'data_sources'
      WHEN contains(x, 'categoria') AND {_any(("pedido", "quantidade", "numero"))} THEN 'categories_by_orders_' || coalesce(dir, 'high')
      WHEN contains(x, 'categoria') THEN 'categories_by_gmv_' || coalesce(dir, 'high')
      WHEN contains(x, 'atras') AND {_any(("estado", "uf"))} THEN 'delay_by_state_' || coalesce(dir, 'high')
      WHEN {_any(("estado", "regiao"))} THEN 'states_by_gmv'
      WHEN {_any(("resumo", "kpi", "indicador", "visao geral", "clientes"))} THEN 'executive_kpis'
    END AS own_tool
  FROM c
), m AS (
  SELECT *, CASE
      WHEN x IS NULL THEN 'none'
      WHEN own_tool LIKE 'categories_by_orders_%' THEN 'categories_by_orders'
      WHEN own_tool LIKE 'categories_by_gmv_%' THEN 'categories_by_gmv'
      WHEN own_tool LIKE 'delay_by_state_%' THEN 'delay_by_state'
      WHEN own_tool IS NULL AND dir IS NOT NULL THEN NULL
      ELSE 'none' END AS marker
  FROM r
), ctx AS (
  SELECT *, last_value(marker IGNORE NULLS) OVER (
      PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS context
  FROM m
), routed AS (
  SELECT conv_id, turn, CASE
      WHEN own_tool IS NOT NULL THEN own_tool
      WHEN dir IS NOT NULL AND context IN ('categories_by_orders', 'categories_by_gmv', 'delay_by_state')
        THEN context || '_' || dir
      WHEN coalesce({_any(("gmv", "pedidos"))}, false) THEN 'executive_kpis'
      ELSE 'fallback' END AS tool, oid
  FROM ctx
)
SELECT conv_id, turn, tool, CASE WHEN tool = 'order_lookup' THEN oid END AS order_id FROM routed
"""
