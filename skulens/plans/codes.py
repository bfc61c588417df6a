"""Jobs over the raw code lists (table ``code_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.operators import codes as C
from skulens.operators.common import scratch_path, with_global_position
from skulens.sources.tables import read_table, site_list
from skulens.sources.versions import read_in_force, replace_table


def filter_list_in_place(spark: SparkSession, address: str) -> None:
    """Replace the code list in force at ``address`` (``position``, ``code``) by
    its usable codes, each once and in the order of first sight, numbered anew."""
    lines = read_in_force(spark, address).select(F.col("position").alias("line_id"), F.col("code").alias("raw"))
    replace_table(with_global_position(C.filter_codes(lines), [F.col("first_line_id")]).select("position", "code"), address)


def run_replace_code_list(spark: SparkSession, root: str, address: str) -> DataFrame:
    """Put the raw code lines in force at ``address``, filter the list there, and
    read it as the next step would."""
    lines = read_table(spark, root, "code_lines")
    replace_table(with_global_position(lines, [F.col("line_id")]).select("position", F.col("raw").alias("code")), address)
    filter_list_in_place(spark, address)
    return read_in_force(spark, address)


def replace_code_list(spark: SparkSession, root: str) -> DataFrame:
    """The filtered code list, read back from an address where it has replaced
    the raw one."""
    return run_replace_code_list(spark, root, scratch_path(spark, "code-list"))


def usable_codes(spark: SparkSession, root: str) -> DataFrame:
    return C.filter_codes(read_table(spark, root, "code_lines"))


def canonicalize_codes(spark: SparkSession, root: str) -> DataFrame:
    return C.canonicalize_codes(read_table(spark, root, "code_lines"))


def filter_codes(spark: SparkSession, root: str) -> DataFrame:
    return usable_codes(spark, root)


def code_filter_report(spark: SparkSession, root: str) -> DataFrame:
    return C.code_filter_report(read_table(spark, root, "code_lines"))


def code_sample(spark: SparkSession, root: str) -> DataFrame:
    return C.code_sample(usable_codes(spark, root))


def plan_searches(spark: SparkSession, root: str) -> DataFrame:
    domains = site_list(read_table(spark, root, "site_lists"), "search")
    return C.plan_searches(usable_codes(spark, root), domains)


def plan_broad_searches(spark: SparkSession, root: str) -> DataFrame:
    return C.plan_broad_searches(usable_codes(spark, root))


def code_clean_collisions(spark: SparkSession, root: str) -> DataFrame:
    return C.code_clean_collisions(usable_codes(spark, root))


def approx_distinct_codes(spark: SparkSession, root: str) -> DataFrame:
    return C.approx_distinct_codes(read_table(spark, root, "code_lines"))


# Reference SQL (DuckDB) for the code jobs, over views named like the tables.
CANONICAL_CODES_SQL = r"""
with s as (
  select line_id, trim(raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) as s
  from code_lines),
d as (select line_id, s, replace(s, ' ', '-') as d from s),
c as (select line_id, s, d,
        case when strpos(d, '-') > 0 and strpos(substr(d, strpos(d, '-') + 1), '-') > 0
             then substr(d, 1, strpos(d, '-') + strpos(substr(d, strpos(d, '-') + 1), '-') - 1) else d end as code
      from d)
select line_id, code,
       strpos(s, ' ') > 0 as space_replaced,
       length(d) - length(replace(d, '-', '')) >= 2 as cut,
       regexp_full_match(code, '\p{L}+') as letters_only,
       length(code) < 6 as too_short
from c
"""

FILTER_CODES_SQL = f"""
select code, min(line_id) as first_line_id
from ({CANONICAL_CODES_SQL}) t
where not letters_only and not too_short
group by code
"""

CODE_FILTER_REPORT_SQL = f"""
with t as ({CANONICAL_CODES_SQL}),
k as (select count(*) as kept, count(distinct code) as fu from t where not letters_only and not too_short)
select count(*)::bigint as original,
       count(*) filter (where space_replaced)::bigint as space_replaced,
       count(*) filter (where cut)::bigint as cut,
       count(*) filter (where letters_only)::bigint as letters_only,
       (max(k.kept) - max(k.fu))::bigint as duplicates,
       max(k.kept)::bigint as kept,
       count(*) filter (where not letters_only and too_short)::bigint as removed_short,
       max(k.fu)::bigint as final_unique
from t, k
"""

CODE_SAMPLE_SQL = f"""
select (row_number() over (order by first_line_id))::int as position, code, length(code)::int as length
from ({FILTER_CODES_SQL}) f order by first_line_id limit 10
"""

REPLACED_CODE_LIST_SQL = f"""
select row_number() over (order by first_line_id) as position, code from ({FILTER_CODES_SQL}) f
"""

PLAN_SEARCHES_SQL = f"""
select f.code, d.domain, d.priority::int as priority, 'site:' || d.domain || ' ' || f.code as query
from ({FILTER_CODES_SQL}) f,
     (select distinct priority, domain from site_lists where list_name = 'search') d
"""

PLAN_BROAD_SEARCHES_SQL = f"""
select code, code as query, first_line_id from ({FILTER_CODES_SQL}) f
"""

CODE_CLEAN_COLLISIONS_SQL = f"""
select regexp_replace(lower(code), '[^a-z0-9]', '', 'g') as clean_code,
       list_sort(list(distinct code)) as codes, count(*)::bigint as n
from ({FILTER_CODES_SQL}) f group by 1 having count(*) >= 2
"""
