"""Jobs over image-row files (``image_lines``) and nested image documents (``image_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skulens.operators import images as I
from skulens.sources.docs import image_doc_items as _items
from skulens.sources.lines import parse_image_lines as _parse
from skulens.sources.tables import read_table


def parsed_image_lines(spark: SparkSession, root: str) -> DataFrame:
    return _parse(read_table(spark, root, "image_lines"))


def parse_image_lines(spark: SparkSession, root: str) -> DataFrame:
    return parsed_image_lines(spark, root).select("line_id", "parts", "sku", "name", "url", "header")


def clean_images(spark: SparkSession, root: str) -> DataFrame:
    return I.clean_images(parsed_image_lines(spark, root))


def group_images(spark: SparkSession, root: str) -> DataFrame:
    return I.group_images(parsed_image_lines(spark, root))


def filter_stats(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "image_lines")
    return I.filter_stats(lines, _parse(lines))


def validate_image_files(spark: SparkSession, root: str) -> DataFrame:
    return I.validate_image_files(parsed_image_lines(spark, root))


def shared_image_urls(spark: SparkSession, root: str) -> DataFrame:
    return I.shared_image_urls(clean_images(spark, root))


def image_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_docs")


def image_doc_items(spark: SparkSession, root: str) -> DataFrame:
    return _items(image_docs(spark, root)).drop("n_images")


def image_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.image_summary(image_docs(spark, root))


def nested_output_audit(spark: SparkSession, root: str) -> DataFrame:
    return I.nested_output_audit(image_docs(spark, root))


def upsert_product_images(spark: SparkSession, root: str) -> DataFrame:
    return I.upsert_product_images(image_docs(spark, root))


# Reference SQL (DuckDB).
_WS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||"
    "chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||"
    "chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)

PARSED_IMAGE_LINES_SQL = f"""
with a as (select line_id, src_file, line, strpos(line, chr(9)) as t1 from image_lines),
b as (select *, case when t1 > 0 then strpos(substr(line, t1 + 1), chr(9)) else 0 end as t2 from a),
c as (select line_id, src_file, line,
             (case when t1 = 0 then 1 when t2 = 0 then 2 else 3 end)::int as parts,
             case when t1 = 0 then line else substr(line, 1, t1 - 1) end as p1,
             case when t1 = 0 then null when t2 = 0 then substr(line, t1 + 1) else substr(line, t1 + 1, t2 - 1) end as p2,
             case when t1 > 0 and t2 > 0 then substr(line, t1 + t2 + 1) end as p3
      from b)
select line_id, src_file, line, parts, trim(p1, {_WS}) as sku, trim(p2, {_WS}) as name, trim(p3, {_WS}) as url,
       coalesce(trim(p1, {_WS}) = 'SKU' and trim(p2, {_WS}) = 'Name', false) as header
from c
"""

PARSE_IMAGE_LINES_SQL = f"select line_id, parts, sku, name, url, header from ({PARSED_IMAGE_LINES_SQL}) t"

CLEAN_IMAGES_SQL = f"""
select line_id, sku, name, url from ({PARSED_IMAGE_LINES_SQL}) t
where parts = 3 and url <> '' and strpos(lower(url), lower(sku)) > 0
"""

GROUP_IMAGES_SQL = f"""
with r as (select upper(sku) as sku, url, min(line_id) as f from ({PARSED_IMAGE_LINES_SQL}) t
           where parts = 3 and url <> '' group by 1, 2)
select sku, list(url order by f) as images, min(f)::bigint as first_line_id from r group by sku
"""

FILTER_STATS_SQL = f"""
select count(*)::bigint as rows_in,
       count(*) filter (where parts = 3 and url <> '' and strpos(lower(url), lower(sku)) > 0)::bigint as rows_out,
       count(*) filter (where parts = 3 and url <> '')::bigint as with_url,
       case when count(*) > 0 then (count(*) filter (where parts = 3 and url <> '' and strpos(lower(url), lower(sku)) > 0))::double / count(*) else 0.0 end as share_kept
from ({PARSED_IMAGE_LINES_SQL}) t
"""

VALIDATE_IMAGE_FILES_SQL = f"""
select src_file, count(*)::bigint as lines, count(*) filter (where header)::bigint as headers,
       count(*) filter (where parts < 3)::bigint as short,
       count(*) filter (where parts = 3 and strpos(url, chr(9)) > 0)::bigint as extra_tabs,
       count(*) filter (where parts = 3 and url = '')::bigint as empty_url,
       count(*) filter (where parts = 3 and url <> '')::bigint as with_url,
       count(*) filter (where parts = 3 and url <> '' and strpos(lower(url), lower(sku)) > 0)::bigint as kept
from ({PARSED_IMAGE_LINES_SQL}) t group by src_file
"""

SHARED_IMAGE_URLS_SQL = f"""
select url, list_sort(list(distinct upper(sku))) as skus, count(distinct upper(sku))::bigint as n
from ({CLEAN_IMAGES_SQL}) c group by url having count(distinct upper(sku)) >= 2
"""

# Items of nested documents whose body is a JSON array: object-ness, the sku
# when it is a JSON string, and the size of images when it is an array.
_DOC_ITEMS_SQL = """
with d as (select doc_id, try_cast(body as json) as j from image_docs where json_type(try_cast(body as json)) = 'ARRAY'),
it as (select doc_id, unnest(json_extract(j, '$[*]')) as item from d)
select doc_id, json_type(item) = 'OBJECT' as is_object,
       case when json_type(item) = 'OBJECT' and json_type(item, '$.sku') = 'VARCHAR'
            then json_extract_string(item, '$.sku') end as sku,
       case when json_type(item) = 'OBJECT' and json_type(item, '$.images') = 'ARRAY'
            then json_array_length(item, '$.images') end as n_images
from it
"""

# Averages print as Python's one-decimal format does (correctly rounded).
_SUMMARY_COLUMNS_SQL = """
       count(*)::bigint as entries, count(distinct sku)::bigint as unique_skus,
       coalesce(sum(case when sku is not null then n_images end), 0)::bigint as images,
       case when count(distinct sku) > 0
            then printf('%.1f', coalesce(sum(case when sku is not null then n_images end), 0)::double
                                / count(distinct sku))::double
            else 0.0 end as avg_images,
       (count(*) - count(distinct sku))::bigint as duplicates
"""

IMAGE_SUMMARY_SQL = f"select {_SUMMARY_COLUMNS_SQL} from ({_DOC_ITEMS_SQL}) k"

NESTED_OUTPUT_AUDIT_SQL = f"""
with docs as (select count(*)::bigint as docs,
                     count(*) filter (where coalesce(json_type(try_cast(body as json)) <> 'ARRAY', true))::bigint as bad_docs
              from image_docs),
s as (select {_SUMMARY_COLUMNS_SQL} from ({_DOC_ITEMS_SQL}) k)
select docs.docs, docs.bad_docs, s.* from docs, s
"""

# Product table merged from all documents: per upper-cased code, distinct
# non-empty image URLs by first appearance (document, item, position) and the
# number of documents that add one.
UPSERT_PRODUCT_IMAGES_SQL = """
with d as (select doc_id, try_cast(body as json) as j from image_docs where json_type(try_cast(body as json)) = 'ARRAY'),
ix as (select doc_id, j, unnest(range(json_array_length(j)::bigint)) as item_index from d),
it as (select doc_id, item_index, json_extract(j, '$[' || item_index || ']') as item from ix),
ok as (select doc_id, item_index, upper(json_extract_string(item, '$.sku')) as sku, item from it
       where json_type(item) = 'OBJECT' and json_type(item, '$.sku') = 'VARCHAR'
         and json_type(item, '$.images') = 'ARRAY'
         and coalesce(list_bool_and(list_transform(json_extract(item, '$.images[*]'),
                                                   lambda x: json_type(x) in ('VARCHAR', 'NULL'))), true)),
gx as (select doc_id, item_index, sku, item, unnest(range(json_array_length(item, '$.images')::bigint)) as img_index
       from ok),
e as (select sku, doc_id, item_index, img_index,
             json_extract_string(item, '$.images[' || img_index || ']') as url from gx),
kept as (select * from e where url is not null and url <> ''),
f as (select sku, url, min(struct_pack(d := doc_id, i := item_index, g := img_index)) as o from kept group by sku, url),
imgs as (select sku, list(url order by o) as images from f group by sku),
dc as (select sku, count(distinct doc_id)::bigint as documents from kept group by sku)
select imgs.sku, imgs.images, dc.documents from imgs join dc using (sku)
"""

# Kept image-row lines exactly as stored.
CLEAN_IMAGE_FILE_SQL = f"""
select line_id, line from image_lines where line_id in (select line_id from ({CLEAN_IMAGES_SQL}) k)
"""

# Kept lines grouped per upper-cased code, images in order of first line.
NEST_IMAGE_FILE_SQL = f"""
with k as (select upper(sku) as sku, url, min(line_id) as f from ({CLEAN_IMAGES_SQL}) c group by 1, 2)
select sku, list(url order by f) as images from k group by sku
"""

# One row per item of each document with an array root.
IMAGE_DOC_ITEMS_SQL = """
with d as (select doc_id, try_cast(body as json) as j from image_docs where json_type(try_cast(body as json)) = 'ARRAY'),
ix as (select doc_id, j, unnest(range(json_array_length(j)::bigint)) as item_index from d),
it as (select doc_id, item_index, json_extract(j, '$[' || item_index || ']') as item from ix),
t as (select doc_id, item_index, item, json_type(item) = 'OBJECT' as is_object,
             case when json_type(item) = 'OBJECT' then json_type(item, '$.images') end as kind
      from it)
select doc_id, item_index::int as item_index, is_object,
       case when is_object and json_type(item, '$.sku') = 'VARCHAR' then json_extract_string(item, '$.sku') end as sku,
       case when kind = 'ARRAY' and coalesce(list_bool_and(list_transform(json_extract(item, '$.images[*]'),
                                                         lambda x: json_type(x) in ('VARCHAR', 'NULL'))), true)
            then json_extract_string(item, '$.images[*]') end as images,
       case when kind is null then 'missing' when kind = 'ARRAY' then 'list' when kind = 'VARCHAR' then 'string'
            else 'other' end as images_kind
from t
"""

PUBLISH_IMAGES_SQL = f"""
with n as ({NEST_IMAGE_FILE_SQL}), p as (select sku, images from ({UPSERT_PRODUCT_IMAGES_SQL}) u),
b as (select sku, p.images is null as fresh, coalesce(p.images, []) as p, coalesce(n.images, []) as n
      from p full join n using (sku)),
c as (select *, list_filter(n, lambda x: not list_contains(p, x)) as added from b)
select sku, p || added as images, added, list_filter(p, lambda x: not list_contains(n, x)) as not_found,
       case when fresh then 'new' when len(added) > 0 then 'grown' else 'same' end as change
from c
"""
