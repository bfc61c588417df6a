"""Jobs over stored search results (table ``search_hits``), link choice,
and containment of codes in stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skulens.operators import containment as K
from skulens.operators import cover as V
from skulens.operators import many_codes as M
from skulens.operators import search as S
from skulens.plans.codes import FILTER_CODES_SQL, usable_codes
from skulens.plans.links import PARSE_LINK_LINES_SQL, parsed_links
from skulens.sources.tables import read_table, site_list


def hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_hits")


def search_domains(spark: SparkSession, root: str) -> DataFrame:
    return site_list(read_table(spark, root, "site_lists"), "search")


def match_results(spark: SparkSession, root: str) -> DataFrame:
    return S.match_results(hits(spark, root))


def select_links(spark: SparkSession, root: str) -> DataFrame:
    return S.select_links(usable_codes(spark, root), hits(spark, root), search_domains(spark, root))


def select_links_loose(spark: SparkSession, root: str) -> DataFrame:
    return S.select_links(usable_codes(spark, root), hits(spark, root), search_domains(spark, root), strict=False)


def link_match_audit(spark: SparkSession, root: str) -> DataFrame:
    return S.link_match_audit(select_links_loose(spark, root))


def dedupe_search_hits(spark: SparkSession, root: str) -> DataFrame:
    return S.dedupe_search_hits(hits(spark, root))


def codes_never_searched(spark: SparkSession, root: str) -> DataFrame:
    return S.codes_never_searched(usable_codes(spark, root), hits(spark, root))


def code_search_status(spark: SparkSession, root: str) -> DataFrame:
    return S.code_search_status(usable_codes(spark, root), hits(spark, root), search_domains(spark, root))


def with_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Loosely chosen links of every usable code, or why it has none."""
    return S.with_placeholders(usable_codes(spark, root), select_links_loose(spark, root), hits(spark, root))


def link_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many broad search results match each usable code."""
    return S.link_counts(usable_codes(spark, root), hits(spark, root))


def restricted_link_file(spark: SparkSession, root: str) -> DataFrame:
    return S.restricted_link_file(usable_codes(spark, root), hits(spark, root), search_domains(spark, root)).drop("first_line_id")


def restricted_link_rows(spark: SparkSession, root: str) -> DataFrame:
    """The restricted link file with its row order ``(first_line_id, priority)``."""
    codes = usable_codes(spark, root)
    links = S.restricted_link_file(codes, hits(spark, root), search_domains(spark, root))
    return links.withColumn("pos", F.struct("first_line_id", "priority"))


def restricted_link_cover(spark: SparkSession, root: str) -> DataFrame:
    rows = restricted_link_rows(spark, root)
    excl = site_list(read_table(spark, root, "site_lists"), "exclude")
    edges, universe = V.cover_edges(rows, excl)
    return V.greedy_cover(edges, universe)


def broad_link_file(spark: SparkSession, root: str) -> DataFrame:
    return S.broad_link_file(usable_codes(spark, root), hits(spark, root)).select("code", "url", "status", "matches")


def broad_link_rows(spark: SparkSession, root: str) -> DataFrame:
    """The broad link file with its row order ``(first_line_id, fetched_at, rank, href)``."""
    links = S.broad_link_file(usable_codes(spark, root), hits(spark, root))
    return links.withColumn("pos", F.struct("first_line_id", "fetched_at", "rank", "href"))


def broad_search_host_cover(spark: SparkSession, root: str) -> DataFrame:
    rows = broad_link_rows(spark, root)
    excl = site_list(read_table(spark, root, "site_lists"), "exclude")
    edges, universe = V.cover_edges(rows, excl)
    return V.greedy_cover(edges, universe).select("round", "host", "new_codes", "covered")


def new_search_sites(spark: SparkSession, root: str) -> DataFrame:
    """Hosts worth adding to the search list: where broad search found the codes
    that the restricted search left without a link, most new codes first."""
    lists = read_table(spark, root, "site_lists").filter(F.col("list_name").isin("search", "exclude"))
    edges, open_codes = S.broad_offers(usable_codes(spark, root), select_links(spark, root), hits(spark, root), lists)
    return V.greedy_cover(edges, open_codes).select(
        F.col("round").alias("position"), "host", "new_codes", F.col("covered").alias("reached"), F.col("universe").alias("open_codes")
    )


def containment_join(spark: SparkSession, root: str) -> DataFrame:
    return K.containment_join(usable_codes(spark, root), read_table(spark, root, "web_pages"))


def approx_containment_join(spark: SparkSession, root: str) -> DataFrame:
    """Pages that mention a usable code, found with automata made for very many
    codes, and compared with the pairs of the join on short windows."""
    return M.checked_pairs(M.containment_search(usable_codes(spark, root), read_table(spark, root, "web_pages")), containment_join(spark, root))


def containment_join_lower(spark: SparkSession, root: str) -> DataFrame:
    return K.containment_join_lower(usable_codes(spark, root), read_table(spark, root, "web_pages"))


def boundary_join(spark: SparkSession, root: str) -> DataFrame:
    return K.boundary_join(usable_codes(spark, root), read_table(spark, root, "web_pages"))


def wrong_product_links(spark: SparkSession, root: str) -> DataFrame:
    """Links whose address names another product of the catalogue, not their own."""
    return K.wrong_product_links(usable_codes(spark, root), parsed_links(spark, root))


# Reference SQL (DuckDB).  clean(x): lower-case, keep a-z and 0-9.
def _clean(x: str) -> str:
    return f"regexp_replace(lower(coalesce({x}, '')), '[^a-z0-9]', '', 'g')"


# Word boundary around a literal (RE2 has no look-behind, so the side
# condition depends on whether the code starts or ends with a word character).
def _boundary(text: str, word: str) -> str:
    esc = f"regexp_replace({word}, '([\\\\.^$|?*+()\\[\\]{{}}\\-])', '\\\\\\1', 'g')"
    before = f"case when regexp_matches({word}, '^[\\p{{L}}\\p{{N}}_]') then '(?:^|[^\\p{{L}}\\p{{N}}_])' else '[\\p{{L}}\\p{{N}}_]' end"
    after = f"case when regexp_matches({word}, '[\\p{{L}}\\p{{N}}_]$') then '(?:$|[^\\p{{L}}\\p{{N}}_])' else '[\\p{{L}}\\p{{N}}_]' end"
    return f"(strpos({text}, {word}) > 0 and regexp_matches({text}, {before} || {esc} || {after}))"


MATCH_RESULTS_SQL = f"""
select code, rank, href, title, snippet, site, fetched_at from search_hits
where error is null and (strpos({_clean('href')}, {_clean('code')}) > 0 or strpos({_clean('title')}, {_clean('code')}) > 0
                         or strpos({_clean('snippet')}, {_clean('code')}) > 0)
"""


def _select_links_sql(strict: bool) -> str:
    cond = f"and {_boundary('lower(h.href)', 'lower(h.code)')}" if strict else ""
    return f"""
with d as (select distinct priority, domain from site_lists where list_name = 'search'),
c as (select h.code, d.domain, d.priority, h.href, h.rank, h.fetched_at
      from search_hits h join d on h.site = d.domain
      where starts_with(h.href, 'http')
        and regexp_replace(lower(coalesce(regexp_extract(h.href, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1), '')), '^www\\.', '')
            = regexp_replace(lower(d.domain), '^www\\.', '')
        {cond}
        and h.code in (select code from ({FILTER_CODES_SQL}) f)),
b as (select *, row_number() over (partition by code, domain order by rank, fetched_at, href) as rn from c),
t as (select *, row_number() over (partition by code order by priority, domain) as dn from b where rn = 1)
select code, domain, priority::int as priority, href as url, rank from t where dn <= 3
"""


SELECT_LINKS_SQL = _select_links_sql(True)
SELECT_LINKS_LOOSE_SQL = _select_links_sql(False)

LINK_MATCH_AUDIT_SQL = f"""
select code, domain, url, strpos(lower(url), lower(code)) > 0 as plain,
       strpos({_clean('url')}, {_clean('code')}) > 0 as clean,
       {_boundary('lower(url)', 'lower(code)')} as boundary
from ({SELECT_LINKS_LOOSE_SQL}) s
"""

DEDUPE_SEARCH_HITS_SQL = """
select code, rank, href, title, snippet, error, site, fetched_at, count(*)::bigint as copies
from search_hits group by all
"""

CODES_NEVER_SEARCHED_SQL = f"""
select code, first_line_id from ({FILTER_CODES_SQL}) f
where code not in (select distinct code from search_hits)
"""

CODE_SEARCH_STATUS_SQL = f"""
with f as ({FILTER_CODES_SQL}),
h as (select code, count(*) filter (where error is null) as results, count(*) filter (where error is not null) as errors,
             count(distinct site) as sites_searched,
             count(*) filter (where error is null and site is null and (strpos({_clean('href')}, {_clean('code')}) > 0
                 or strpos({_clean('title')}, {_clean('code')}) > 0 or strpos({_clean('snippet')}, {_clean('code')}) > 0)) as broad
      from search_hits group by code),
l as (select code, count(*) as links from ({SELECT_LINKS_SQL}) s group by code)
select f.code, f.first_line_id::bigint as first_line_id, coalesce(h.results, 0)::bigint as results,
       coalesce(h.errors, 0)::bigint as errors, coalesce(h.sites_searched, 0)::bigint as sites_searched,
       coalesce(l.links, 0)::bigint as links, coalesce(h.broad, 0)::bigint as broad_matches
from f left join h using (code) left join l using (code)
"""

RESTRICTED_LINK_FILE_SQL = f"""
with f as ({FILTER_CODES_SQL}),
s as ({SELECT_LINKS_SQL}),
e as (select code, arg_min(error, (fetched_at, error)) as err from search_hits where error is not null group by code)
select code, url, 'FOUND' as status, priority from s
union all
select f.code, case when e.err is not null then 'ERROR: ' || e.err else 'NOT_FOUND' end,
       case when e.err is not null then 'ERROR' else 'NOT_FOUND' end, null::int
from f left join e using (code) where f.code not in (select code from s)
"""

BROAD_LINK_FILE_SQL = f"""
with f as ({FILTER_CODES_SQL}),
m as (select h.code, coalesce(h.href, '') as url from search_hits h
      where h.site is null and h.code in (select code from f)
        and (strpos({_clean('h.href')}, {_clean('h.code')}) > 0 or strpos({_clean('h.title')}, {_clean('h.code')}) > 0
             or strpos({_clean('h.snippet')}, {_clean('h.code')}) > 0)),
n as (select code, count(*) as matches from m group by code),
e as (select code, arg_min(error, (fetched_at, error)) as err from search_hits
      where error is not null and site is null group by code)
select m.code, m.url, 'FOUND' as status, n.matches::bigint as matches from m join n using (code)
union all
select f.code, case when e.err is not null then 'ERROR: ' || e.err else 'NOT_FOUND' end,
       case when e.err is not null then 'ERROR' else 'NOT_FOUND' end, 0::bigint
from f left join e using (code) where f.code not in (select code from n)
"""

CONTAINMENT_JOIN_LOWER_SQL = f"""
select distinct f.code, p.page_id from ({FILTER_CODES_SQL}) f, web_pages p
where strpos(lower(p.url), lower(f.code)) > 0
"""

BOUNDARY_JOIN_SQL = f"""
select distinct f.code, p.page_id from ({FILTER_CODES_SQL}) f, web_pages p
where {_boundary('lower(p.url)', 'lower(f.code)')}
"""

CONTAINMENT_JOIN_SQL = f"""
with f as (select code, {_clean('code')} as k from ({FILTER_CODES_SQL}) x),
p as (select page_id, {_clean('url')} as u, {_clean('html')} as h from web_pages where html is not null)
select f.code, p.page_id, bool_or(strpos(p.u, f.k) > 0) as in_url
from f, p where strpos(p.u, f.k) > 0 or strpos(p.h, f.k) > 0
group by 1, 2
"""

WRONG_PRODUCT_LINKS_SQL = f"""
with f as ({FILTER_CODES_SQL}),
l as (select line_id, code, url from ({PARSE_LINK_LINES_SQL}) p
      where status = 'HTTP' and strpos({_clean('url')}, {_clean('code')}) = 0),
o as (select l.url, list_sort(list(distinct f.code)) as other_codes
      from (select distinct url from l) l, f where {_boundary('lower(l.url)', 'lower(f.code)')} group by l.url)
select line_id, l.code, url, other_codes from l join o using (url)
"""

WITH_PLACEHOLDERS_SQL = f"""
with f as ({FILTER_CODES_SQL}), s as ({SELECT_LINKS_LOOSE_SQL}),
e as (select code, arg_min(error, (fetched_at, error)) as err from search_hits where error is not null group by code)
select code, url, 'FOUND' as status from s
union all
select f.code, case when err is not null then 'ERROR: ' || err else 'NOT_FOUND' end,
       case when err is not null then 'ERROR' else 'NOT_FOUND' end
from f left join e using (code) where f.code not in (select code from s)
"""

LINK_COUNTS_SQL = f"""
select f.code, count(h.code)::bigint as matches from ({FILTER_CODES_SQL}) f
left join (select code from search_hits where site is null
           and (strpos({_clean('href')}, {_clean('code')}) > 0 or strpos({_clean('title')}, {_clean('code')}) > 0
                or strpos({_clean('snippet')}, {_clean('code')}) > 0)) h on f.code = h.code
group by f.code
"""
