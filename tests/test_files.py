"""File readers: whole-file JSON documents and image sizes from image files."""

import os
import struct
import tempfile
import zlib

from skulens.sources.docs import image_doc_items
from skulens.sources.files import read_image_sizes, read_json_documents


def _png(width, height):
    """A minimal grey PNG of the given size."""
    def chunk(kind, data):
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body) & 0xFFFFFFFF)
    rows = b"".join(b"\x00" + b"\x80" * width for _ in range(height))
    header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


def test_read_json_documents_numbers_files_in_path_order(spark):
    folder = tempfile.mkdtemp(prefix="skulens-docs-")
    bodies = {
        "b.json": '[{"sku": "AB1234", "images": ["https://i.example/AB1234.jpg"]},\n 7]',
        "a.json": '[{"sku": "CD5678", "images": []}]',
        "c.json": '[{"sku": "EF9999", "images": ["x"',  # cut off on purpose
    }
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    docs = read_json_documents(spark, folder)
    got = [(r["doc_id"], os.path.basename(r["path"]), r["body"]) for r in docs.orderBy("doc_id").collect()]
    assert got == [(1, "a.json", bodies["a.json"]), (2, "b.json", bodies["b.json"]), (3, "c.json", bodies["c.json"])]
    items = sorted((r["doc_id"], r["item_index"], r["sku"]) for r in image_doc_items(docs).collect())
    assert items == [(1, 0, "CD5678"), (2, 0, "AB1234"), (2, 1, None)]


def test_read_image_sizes(spark):
    folder = tempfile.mkdtemp(prefix="skulens-img-")
    with open(os.path.join(folder, "small.png"), "wb") as fh:
        fh.write(_png(3, 2))
    with open(os.path.join(folder, "big.png"), "wb") as fh:
        fh.write(_png(120, 101))
    with open(os.path.join(folder, "broken.png"), "wb") as fh:
        fh.write(b"not an image")  # made-up corrupt file
    got = {os.path.basename(r["src"]): (r["width"], r["height"]) for r in read_image_sizes(spark, folder).collect()}
    assert got == {"small.png": (3, 2), "big.png": (120, 101), "broken.png": (None, None)}
