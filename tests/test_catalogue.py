"""The end-to-end catalogue job on small tables built here, checked row by row."""

import datetime as dt
import glob
import os
import tempfile

from skulens.plans import jobs, search

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def _page(og_image=None, h1="Item", imgs=()):
    meta = f'<meta property="og:image" content="{og_image}">' if og_image else ""
    body = "".join(f'<img src="{s}">' for s in imgs)
    return f"<html><head>{meta}</head><body><h1>{h1}</h1>{body}</body></html>"


def _write_tables(spark, root):
    codes = [(1, "a.txt", 1, "  ab-1234 "), (2, "a.txt", 2, "AB-1234"), (3, "a.txt", 3, "CD-5678"),
             (4, "b.txt", 1, "EF-9999"), (5, "b.txt", 2, "GH-0001"), (6, "b.txt", 3, ""),
             (7, "b.txt", 4, "JK-0002"), (8, "b.txt", 5, "TIE-01"), (9, "b.txt", 6, "NONE-1")]
    spark.createDataFrame(codes, "line_id bigint, src_file string, line_no bigint, raw string") \
        .write.parquet(os.path.join(root, "code_lines.parquet"))
    sites = [("search", 1, "shop.example"), ("search", 2, "www.store.test"), ("exclude", 1, "www.market.example")]
    spark.createDataFrame(sites, "list_name string, priority int, domain string") \
        .write.parquet(os.path.join(root, "site_lists.parquet"))
    hit = "code string, rank int, href string, title string, snippet string, error string, site string, fetched_at timestamp"
    hits = [
        ("ab-1234", 1, "https://www.shop.example/p/ab-1234", "t", "s", None, "shop.example", T0),
        ("AB-1234", 1, "https://store.test/item/AB-1234.html", "t", "s", None, "www.store.test", T0),
        ("CD-5678", 1, "https://shop.example/a/CD-5678", "t", "s", None, "shop.example", T0),
        ("CD-5678", 2, "https://shop.example/b/CD-5678", "t", "s", None, "shop.example", T0),
        ("EF-9999", None, None, None, None, "timeout", "shop.example", T0),
        ("GH-0001", 1, "https://shop.example/g/gh-0001", "t", "s", None, "shop.example", T0),
        ("JK-0002", 1, "https://shop.example/j/JK-0002", "t", "s", None, "shop.example", T0),
        ("TIE-01", 1, "https://shop.example/p/tie-01", "t", "s", None, "shop.example", T0),
        ("AB-1234", 1, "https://wide.example/ab1234", None, None, None, None, T0),
    ]
    spark.createDataFrame(hits, hit).write.parquet(os.path.join(root, "search_hits.parquet"))
    pages = [
        (1, "https://www.shop.example/p/ab-1234", 200, _page(og_image="https://img.example/AB-1234_main.jpg"), T0),
        (2, "https://store.test/item/AB-1234.html", 200,
         _page(imgs=("https://store.test/i/ab-1234-s.jpg", "/i/ab-1234-l.jpg")), T0),
        (3, "https://shop.example/a/CD-5678", 200, _page(og_image="https://cdn.example/logo.png"), T0),
        # Two fetches of one address: the later one, without any image, is the one used.
        (4, "https://shop.example/g/gh-0001", 200, _page(og_image="https://x.example/GH-0001.jpg"), T0),
        (5, "https://shop.example/g/gh-0001", 200, _page(), T0 + dt.timedelta(days=1)),
        # Fetched at the same time as the page of the search result, which is preferred.
        (9, "https://shop.example/p/tie-01", 200, _page(og_image="https://x.example/TIE-01-web.jpg"), T0),
    ]
    spark.createDataFrame(pages, "page_id bigint, url string, status int, html string, fetched_at timestamp") \
        .write.parquet(os.path.join(root, "web_pages.parquet"))
    sizes = [("https://store.test/i/ab-1234-s.jpg", 50, 50, T0), ("https://store.test/i/ab-1234-l.jpg", 400, 300, T0)]
    spark.createDataFrame(sizes, "src string, width int, height int, measured_at timestamp") \
        .write.parquet(os.path.join(root, "image_sizes.parquet"))
    # Pages fetched from search results have ids of their own: 3 and 4 are other pages above.
    found = [
        (3, "https://shop.example/g/gh-0001", 200, _page(og_image="https://x.example/other.jpg"), T0),
        (4, "https://shop.example/j/JK-0002", 200, _page(imgs=("/i/JK-0002.jpg",), h1="two\nlines"), T0),
        (5, "https://shop.example/p/tie-01", 200, _page(og_image="https://x.example/TIE-01-found.jpg"), T0),
    ]
    spark.createDataFrame(found, "page_id bigint, url string, status int, html string, fetched_at timestamp") \
        .write.parquet(os.path.join(root, "hit_pages.parquet"))
    spark.createDataFrame([("https://shop.example/i/JK-0002.jpg", 100, 100, T0)],
                          "src string, width int, height int, measured_at timestamp") \
        .write.parquet(os.path.join(root, "hit_image_sizes.parquet"))


def test_catalogue_to_images_on_built_tables(spark):
    root = tempfile.mkdtemp(prefix="skulens-catalogue-")
    _write_tables(spark, root)
    got = {r["sku"]: list(r["images"]) for r in jobs.catalogue_to_images(spark, root).collect()}
    # ab-1234 and AB-1234 merge under one upper-cased code; the first-seen code's
    # share image comes first, then the sized fallback image of the second code.
    # CD-5678's share image is a logo without the code, GH-0001's latest page has
    # no image, EF-9999 only has an error: all three are absent.
    assert got == {"AB-1234": ["https://img.example/AB-1234_main.jpg", "https://store.test/i/ab-1234-l.jpg"],
                   "JK-0002": ["https://shop.example/i/JK-0002.jpg"], "TIE-01": ["https://x.example/TIE-01-found.jpg"]}


def test_code_image_status_on_built_tables(spark):
    root = tempfile.mkdtemp(prefix="skulens-catalogue-")
    _write_tables(spark, root)
    got = {r["code"]: tuple(r)[1:] for r in jobs.code_image_status(spark, root).collect()}
    assert got == {
        "ab-1234": (1, 1, 1, 1, 1, "has_image"), "AB-1234": (2, 1, 1, 1, 1, "has_image"),
        "CD-5678": (3, 1, 1, 1, 0, "wrong_image"), "EF-9999": (4, 0, 0, 0, 0, "no_link"),
        "GH-0001": (5, 1, 1, 0, 0, "no_image"), "JK-0002": (7, 1, 1, 1, 1, "has_image"),
        "TIE-01": (8, 1, 1, 1, 1, "has_image"), "NONE-1": (9, 0, 0, 0, 0, "not_searched"),
    }


def _lines(path):
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    return [line for f in files for line in open(f, encoding="utf-8").read().splitlines()]


def test_broad_search_files_on_built_tables(spark):
    root, out = tempfile.mkdtemp(prefix="skulens-catalogue-"), tempfile.mkdtemp(prefix="skulens-job-")
    _write_tables(spark, root)
    jobs.run_broad_link_file(spark, root, os.path.join(out, "broad"))
    lines = _lines(os.path.join(out, "broad", "links"))
    assert lines[:2] == ["ab-1234\tNOT_FOUND", "AB-1234\thttps://wide.example/ab1234"] and len(lines) == 8
    rounds = jobs.run_broad_search_host_cover(spark, root, os.path.join(out, "cover"))
    assert [tuple(r) for r in rounds.collect()] == [(1, "www.wide.example", 1, 1)]
    assert spark.read.parquet(os.path.join(out, "cover", "uncovered")).count() == 7


def test_restricted_link_file_on_built_tables(spark):
    root = tempfile.mkdtemp(prefix="skulens-catalogue-")
    _write_tables(spark, root)
    got = sorted(tuple(r) for r in search.restricted_link_file(spark, root).collect())
    assert got == sorted([
        ("ab-1234", "https://www.shop.example/p/ab-1234", "FOUND", 1),
        ("AB-1234", "https://store.test/item/AB-1234.html", "FOUND", 2),
        ("CD-5678", "https://shop.example/a/CD-5678", "FOUND", 1),
        ("EF-9999", "ERROR: timeout", "ERROR", None),
        ("GH-0001", "https://shop.example/g/gh-0001", "FOUND", 1),
        ("JK-0002", "https://shop.example/j/JK-0002", "FOUND", 1),
        ("NONE-1", "NOT_FOUND", "NOT_FOUND", None),
        ("TIE-01", "https://shop.example/p/tie-01", "FOUND", 1),
    ], key=str)


def test_new_search_sites_on_built_tables(spark):
    root = tempfile.mkdtemp(prefix="skulens-catalogue-")
    _write_tables(spark, root)
    assert search.new_search_sites(spark, root).collect() == []  # AB-1234 has a link already
    # Addresses made up for the test, the user name and password in the first too.
    found = [
        ("EF-9999", "https://u:p@www.New.example:8080/ef-9999"), ("NONE-1", "https://new.example/none-1"),
        ("NONE-1", "https://new.example/none-1"),                                        # delivered twice
        ("NONE-1", "https://early.example/none-1"), ("EF-9999", "https://early.example/ef-9999x"),  # the second is another code
        ("EF-9999", "https://market.example/ef-9999"), ("EF-9999", "https://shop.example/ef-9999"),  # known already
        ("EF-9999", "http://[bad/ef-9999"), ("EF-9999", "http:///ef-9999"), ("none-1", "https://z.example/none-1"),
    ]
    rows = [(code, 1, url, None, None, None, None, T0) for code, url in found]
    spark.createDataFrame(rows, spark.read.parquet(os.path.join(root, "search_hits.parquet")).schema) \
        .write.mode("append").parquet(os.path.join(root, "search_hits.parquet"))
    assert [tuple(r) for r in search.new_search_sites(spark, root).collect()] == [(1, "new.example", 2, 2, 2)]
