"""Nested image documents and image rows against plain-Python readings."""

import json

from skulens.operators import images as I
from skulens.sources.docs import image_doc_items
from skulens.sources.lines import parse_image_lines

# Invented documents covering every malformed shape.
DOCS = [
    '[{"sku": "AB1234", "images": ["u1", "u2"]}, {"sku": "ab1234", "images": ["u2", "u3"]}, 7]',
    '[{"sku": "CD5678", "images": "u9"}, {"images": ["u4"]}, {"sku": "EF0001", "images": []}, {"sku": "EF0001", "extra": 1}]',
    '{"products": [{"sku": "ZZ9999", "images": ["x"]}]}',
    '[{"sku": "GH1111", "images": ["u5", ""]',
    "[]",
    '[{"sku": 12345, "images": ["n1"]}, {"sku": "AB1234", "images": ["u1"], "sku": "AB1234"}, null]',
]


def _docs(spark):
    return spark.createDataFrame([(i, f"d{i}.json", b) for i, b in enumerate(DOCS)], "doc_id long, path string, body string")


def _model_items():
    out = []
    for i, body in enumerate(DOCS):
        try:
            root = json.loads(body)
        except ValueError:
            continue
        if not isinstance(root, list):
            continue
        for j, it in enumerate(root):
            obj = isinstance(it, dict)
            sku = it.get("sku") if obj and isinstance(it.get("sku"), str) else None
            imgs = it.get("images") if obj else None
            kind = "missing" if not obj or "images" not in it or imgs is None else (
                "list" if isinstance(imgs, list) else "string" if isinstance(imgs, str) else "other")
            out.append((i, j, obj, sku, imgs if isinstance(imgs, list) else None, kind))
    return out


def test_items_match_json_model(spark):
    got = sorted(
        (r["doc_id"], r["item_index"], r["is_object"], r["sku"], r["images"], r["images_kind"])
        for r in image_doc_items(_docs(spark)).collect()
    )
    assert got == sorted(_model_items())


def test_summary_and_audit(spark):
    items = _model_items()
    entries = len(items)
    skus = {s for _, _, o, s, _, _ in items if o and s is not None}
    images = sum(len(im) for _, _, o, s, im, k in items if o and s is not None and k == "list")
    r = I.nested_output_audit(_docs(spark)).collect()[0]
    assert (r["docs"], r["bad_docs"]) == (len(DOCS), 2)
    assert (r["entries"], r["unique_skus"], r["images"]) == (entries, len(skus), images)
    assert r["avg_images"] == float(f"{images / len(skus):.1f}")
    assert r["duplicates"] == entries - len(skus)


def test_upsert_batches_equal_all_at_once(spark):
    docs = _docs(spark)
    whole = {r["sku"]: (r["images"], r["documents"]) for r in I.upsert_product_images(docs).collect()}
    assert whole["AB1234"] == (["u1", "u2", "u3"], 2)
    table = I.upsert_product_images(docs.filter("doc_id < 2"))
    table = I.merge_product_table(table, docs.filter("doc_id >= 2"))
    assert {r["sku"]: (r["images"], r["documents"]) for r in table.collect()} == whole


# Invented image-row lines (header, short, long, quoted and padded rows).
LINES = [
    "SKU\tName\tImage_URL", "AB1234\tBoot\thttps://img.example/ab1234_1.jpg", "AB1234\tBoot\thttps://img.example/logo.jpg",
    "ab1234\t\thttps://img.example/AB1234_2.jpg", "CD5678\tShoe", "\t\thttps://img.example/x.jpg",
    'EF0001\t"Boot, red"\thttps://img.example/ef0001.jpg\textra', "  GH2222 \t Name \t https://img.example/gh2222.png ",
    "", "AB1234\tBoot\thttps://img.example/ab1234_1.jpg", "IJ-333\tX\thttps://img.example/ij_333.jpg",
]


def _lines(spark):
    return spark.createDataFrame([(i, "f.txt", i + 1, s) for i, s in enumerate(LINES)], "line_id long, src_file string, line_no long, line string")


def test_clean_and_group(spark):
    parsed = parse_image_lines(_lines(spark))
    kept = sorted(r["line_id"] for r in I.clean_images(parsed).collect())
    assert kept == [1, 3, 5, 6, 7, 9]
    again = I.clean_images(parse_image_lines(_lines(spark).filter(f"line_id in ({','.join(map(str, kept))})")))
    assert again.count() == len(kept)
    groups = {r["sku"]: r["images"] for r in I.group_images(parsed).collect()}
    assert groups["AB1234"] == ["https://img.example/ab1234_1.jpg", "https://img.example/logo.jpg", "https://img.example/AB1234_2.jpg"]
    assert groups["SKU"] == ["Image_URL"]
    assert groups["EF0001"] == ["https://img.example/ef0001.jpg\textra"]
    stats = I.filter_stats(_lines(spark), parsed).collect()[0]
    assert (stats["rows_in"], stats["rows_out"], stats["with_url"]) == (11, 6, 9)


def test_one_decimal_like_python_format(spark):
    pairs = [(a, b) for b in range(1, 41) for a in range(0, 120)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(I.one_decimal(df["a"], df["b"])).collect()]
    assert got == [float(f"{a / b:.1f}") for a, b in pairs]
