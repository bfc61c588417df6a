"""Host rules for link URLs.

Reports disagree on how a URL's host is normalised, so each rule is its own
function:

* ``netloc``      - text after ``scheme://`` up to ``/``, ``?`` or ``#``; '' if none.
* ``strip_www``   - lower-cased, one leading ``www.`` removed (link choice).
* ``count_host``  - lower-cased, ``www.`` added, port kept; null for empty hosts
                    or non-http(s) URLs (host hit counts).
* ``cover_host``  - lower-cased, cut at the first ``:``, ``www.`` added; the empty
                    host becomes ``www.`` (host cover).
* ``gap_host``    - '' for an empty host, else lower-cased with ``www.`` added,
                    port kept (must-have gaps).

None of them fails on a broken URL such as ``http://[bad``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
_NETLOC = SCHEME + r"([^/?#]*)"


def is_http(url: Column) -> Column:
    """``http://`` or ``https://`` prefix, case-sensitive."""
    return F.coalesce(url.startswith("http://") | url.startswith("https://"), F.lit(False))


def netloc(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _NETLOC, 1)


def with_www(host: Column) -> Column:
    return F.when(host.startswith("www."), host).otherwise(F.concat(F.lit("www."), host))


def strip_www(host: Column) -> Column:
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def count_host(url: Column, net: Column) -> Column:
    return F.when((net != "") & is_http(url), with_www(F.lower(net)))


def cover_host(net: Column) -> Column:
    return with_www(F.substring_index(F.lower(net), ":", 1))


def gap_host(net: Column) -> Column:
    return F.when(net == "", F.lit("")).otherwise(with_www(F.lower(net)))
