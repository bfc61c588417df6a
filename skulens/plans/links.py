"""Jobs over the raw link files (table ``link_lines``) and the site lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.operators import cover as V
from skulens.operators import links as L
from skulens.sources.lines import parse_link_lines as _parse
from skulens.sources.tables import read_table, site_list

MAX_COVERAGE_BUDGET = 5


def parsed_links(spark: SparkSession, root: str) -> DataFrame:
    return _parse(read_table(spark, root, "link_lines"))


def parse_link_lines(spark: SparkSession, root: str) -> DataFrame:
    return parsed_links(spark, root).select("line_id", "code", "url", "parts", "status")


def link_hosts(spark: SparkSession, root: str) -> DataFrame:
    return L.link_hosts(parsed_links(spark, root))


def count_sites(spark: SparkSession, root: str) -> DataFrame:
    return L.count_sites(parsed_links(spark, root))


def must_have(spark: SparkSession, root: str) -> DataFrame:
    return site_list(read_table(spark, root, "site_lists"), "must_have")


def excluded(spark: SparkSession, root: str) -> DataFrame:
    return site_list(read_table(spark, root, "site_lists"), "exclude")


def missing_sites(spark: SparkSession, root: str) -> DataFrame:
    return L.missing_sites(parsed_links(spark, root), must_have(spark, root))


def codes_per_must_have_host(spark: SparkSession, root: str) -> DataFrame:
    return L.codes_per_must_have_host(parsed_links(spark, root), must_have(spark, root))


def validate_link_files(spark: SparkSession, root: str) -> DataFrame:
    return L.validate_link_files(parsed_links(spark, root))


def cover_rows(spark: SparkSession, root: str) -> DataFrame:
    """Two-part link rows as ``(code, url, pos)`` with ``pos = line_id``."""
    return parsed_links(spark, root).filter(F.col("parts") == 2).select("code", "url", F.col("line_id").alias("pos"))


def greedy_cover(spark: SparkSession, root: str, max_rounds: int | None = None) -> DataFrame:
    edges, universe = V.cover_edges(cover_rows(spark, root), excluded(spark, root))
    return V.greedy_cover(edges, universe, max_rounds)


def max_coverage_hosts(spark: SparkSession, root: str, k: int = MAX_COVERAGE_BUDGET) -> DataFrame:
    rounds = greedy_cover(spark, root, max_rounds=k)
    return rounds.withColumn("share", (F.col("covered") / F.col("universe")).cast("double"))


def approx_greedy_cover(spark: SparkSession, root: str) -> DataFrame:
    edges, universe = V.cover_edges(cover_rows(spark, root), excluded(spark, root))
    return V.approx_greedy_cover(edges, universe)


def uncovered(spark: SparkSession, root: str) -> DataFrame:
    return V.uncovered(cover_rows(spark, root), excluded(spark, root))


def approx_host_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.approx_host_counts(parsed_links(spark, root))


def approx_codes_per_host(spark: SparkSession, root: str) -> DataFrame:
    return L.approx_codes_per_host(parsed_links(spark, root))


# Reference SQL (DuckDB) for the link jobs.
_WS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||"
    "chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||"
    "chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)

PARSED_LINKS_SQL = f"""
with s as (select line_id, src_file, line_no, line, trim(line, {_WS}) as s from link_lines),
p as (select *, strpos(s, chr(9)) as tab from s)
select line_id, src_file,
       case when tab > 0 then substr(s, 1, tab - 1) else s end as code,
       case when tab > 0 then substr(s, tab + 1) end as url,
       (case when tab > 0 then 2 else 1 end)::int as parts,
       case when tab = 0 then null
            when substr(s, tab + 1) = 'NOT_FOUND' then 'NOT_FOUND'
            when starts_with(substr(s, tab + 1), 'ERROR:') then 'ERROR'
            when starts_with(substr(s, tab + 1), 'http://') or starts_with(substr(s, tab + 1), 'https://') then 'HTTP'
            else 'OTHER' end as status,
       s = '' as blank
from p
"""

PARSE_LINK_LINES_SQL = f"select line_id, code, url, parts, status from ({PARSED_LINKS_SQL}) t"

LINK_HOSTS_SQL = f"""
with t as (
  select line_id, url, status,
         case when status in ('NOT_FOUND', 'ERROR') then ''
              else coalesce(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1), '') end as netloc
  from ({PARSED_LINKS_SQL}) p where parts = 2)
select line_id, netloc,
       regexp_replace(lower(netloc), '^www\\.', '') as strip_www,
       case when netloc = '' or not (starts_with(url, 'http://') or starts_with(url, 'https://')) then null
            when starts_with(lower(netloc), 'www.') then lower(netloc) else 'www.' || lower(netloc) end as count_host,
       case when starts_with(split_part(lower(netloc), ':', 1), 'www.') then split_part(lower(netloc), ':', 1)
            else 'www.' || split_part(lower(netloc), ':', 1) end as cover_host,
       case when netloc = '' then '' when starts_with(lower(netloc), 'www.') then lower(netloc)
            else 'www.' || lower(netloc) end as gap_host
from t
"""

_HTTP_HOSTS_SQL = f"""
select p.code, p.line_id, h.count_host, h.gap_host, h.cover_host
from ({PARSED_LINKS_SQL}) p join ({LINK_HOSTS_SQL}) h using (line_id)
where p.parts = 2 and p.status = 'HTTP'
"""

COUNT_SITES_SQL = f"""
with c as (select count_host as host, count(*) as hits, min(line_id) as first_line_id
           from ({_HTTP_HOSTS_SQL}) t where count_host is not null group by 1)
select host, hits::bigint as hits, first_line_id::bigint as first_line_id,
       (row_number() over (order by hits desc, first_line_id))::int as position
from c
"""

MISSING_SITES_SQL = f"""
with m as (select distinct domain from site_lists where list_name = 'must_have')
select code, min(line_id)::bigint as first_line_id, count(distinct gap_host)::bigint as hosts
from ({_HTTP_HOSTS_SQL}) t
group by code
having not bool_or(gap_host in (select domain from m))
"""

CODES_PER_MUST_HAVE_HOST_SQL = f"""
with m as (select distinct domain from site_lists where list_name = 'must_have'),
t as ({_HTTP_HOSTS_SQL})
select m.domain as host, count(distinct t.code)::bigint as codes, count(t.code)::bigint as hits
from m left join t on t.gap_host = m.domain
group by m.domain
"""

VALIDATE_LINK_FILES_SQL = f"""
select src_file, count(*)::bigint as lines,
       count(*) filter (where blank)::bigint as blank,
       count(*) filter (where parts = 1 and not blank)::bigint as no_tab,
       count(*) filter (where parts = 2 and strpos(url, chr(9)) > 0)::bigint as extra_tab,
       count(*) filter (where parts = 2 and status = 'NOT_FOUND')::bigint as not_found,
       count(*) filter (where parts = 2 and status = 'ERROR')::bigint as error,
       count(*) filter (where parts = 2 and status = 'HTTP')::bigint as http,
       count(*) filter (where parts = 2 and status = 'OTHER')::bigint as other,
       count(distinct case when parts = 2 then code end)::bigint as distinct_codes
from ({PARSED_LINKS_SQL}) p group by src_file
"""

UNCOVERED_SQL = f"""
with p as (select * from ({PARSED_LINKS_SQL}) x where parts = 2),
ex as (select distinct domain from site_lists where list_name = 'exclude'),
e as (select distinct code from ({_HTTP_HOSTS_SQL}) t where cover_host not in (select domain from ex))
select code, min(line_id)::bigint as first_line_id,
       case when bool_or(status = 'HTTP') then 'excluded_only' else 'no_link' end as reason
from p where code not in (select code from e)
group by code
"""

# First rounds of the greedy host cover, unrolled one common table expression
# per round (ties: smaller first position, then host name).
def _cover_rounds_sql(k: int) -> str:
    parts = [
        f"ex as (select distinct domain from site_lists where list_name = 'exclude')",
        f"u as (select count(distinct code) as n from ({PARSED_LINKS_SQL}) p where parts = 2)",
        f"e0 as (select cover_host as host, code, min(line_id) as pos from ({_HTTP_HOSTS_SQL}) t"
        f" where cover_host not in (select domain from ex) group by 1, 2)",
        "f as (select host, min(pos) as fp from e0 group by host)",
    ]
    for r in range(1, k + 1):
        parts.append(
            f"p{r} as (select e.host, count(*) as n from e{r - 1} e join f using (host)"
            f" group by e.host, f.fp order by n desc, f.fp, e.host limit 1)"
        )
        parts.append(
            f"e{r} as (select * from e{r - 1} where code not in"
            f" (select code from e{r - 1} where host in (select host from p{r})))"
        )
    picks = " union all ".join(f"select {r} as round, host, n from p{r}" for r in range(1, k + 1))
    return (
        "with " + ",\n".join(parts) + f",\npicks as ({picks})\n"
        "select round::int as round, host, picks.n::bigint as new_codes,\n"
        "       (sum(picks.n) over (order by round))::bigint as covered, u.n::bigint as universe,\n"
        "       (sum(picks.n) over (order by round))::double / u.n as share\n"
        "from picks, u"
    )


MAX_COVERAGE_HOSTS_SQL = _cover_rounds_sql(MAX_COVERAGE_BUDGET)
