"""Reference SQL for the rule-table queries, written for DuckDB over views named
like the tables.  The tests run each statement and compare it with the Spark
query of the same name."""

# One rule per (source_table, operate_type), the largest rule_seq winning.
ROUTING_RULES_SQL = """
select source_table || ':' || operate_type as rule_key, rule_seq, source_table, operate_type,
       sink_type, sink_table, sink_columns, sink_pk, sink_extend, updated_at
from (
  select *, row_number() over (partition by source_table, operate_type order by rule_seq desc) as rn
  from table_process
  where source_table is not null and operate_type is not null
) where rn = 1
"""

# The same, restricted to rules saved by 2026-03-08 00:00:00 UTC.
ROUTING_RULES_AS_OF_SQL = """
select source_table || ':' || operate_type as rule_key, rule_seq, source_table, operate_type,
       sink_type, sink_table, sink_columns, sink_pk, sink_extend, updated_at
from (
  select *, row_number() over (partition by source_table, operate_type order by rule_seq desc) as rn
  from table_process
  where source_table is not null and operate_type is not null
    and updated_at <= timestamptz '2026-03-08 00:00:00+00'
) where rn = 1
"""

# Each message of both feeds once, with its number of copies.
DELIVERY_DEDUP_SQL = """
select 'app_log_raw' as source, seq, any_value(received_at) as received_at, any_value(value) as value,
       count(*) as copies
from app_log_raw group by seq
union all
select 'db_change_raw' as source, seq, any_value(received_at), any_value(value), count(*)
from db_change_raw group by seq
"""

# Rule rows bound to camelCase names.
BIND_COLUMNS_SQL = """
select rule_seq as ruleSeq, source_table as sourceTable, operate_type as operateType,
       sink_type as sinkType, sink_table as sinkTable, sink_columns as sinkColumns,
       sink_pk as sinkPk, sink_extend as sinkExtend
from table_process
"""

# Dimension tables to provision: the first insert-to-hbase rule per source table,
# then the smallest rule_seq per sink table; trimmed column list, key or 'id'.
DIM_TABLE_SPECS_SQL = """
with cand as (
  select * from table_process where operate_type = 'insert' and sink_type = 'hbase'
), first_per_source as (
  select * from (
    select *, row_number() over (partition by source_table order by rule_seq) as rn from cand
  ) where rn = 1
), spec as (
  select * from (
    select *, row_number() over (partition by sink_table order by rule_seq) as rn2 from first_per_source
  ) where rn2 = 1
), shaped as (
  select sink_table, source_table, rule_seq,
         list_filter(list_transform(string_split(coalesce(sink_columns, ''), ','), lambda x: trim(x)), lambda x: x <> '')
           as columns,
         coalesce(trim(sink_pk), 'id') as pk,
         coalesce(sink_extend, '') as extend
  from spec
)
select sink_table, source_table, rule_seq, columns, pk, extend,
       len(columns) > 0 and list_contains(columns, pk) as valid
from shaped
"""
