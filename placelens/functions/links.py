"""Column expressions over links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading scheme: a letter, then letters, digits, '+', '.', '-', then '://'.
SCHEME = r"^[a-z][a-z0-9+.-]*://"
# User info: anything up to an '@' that comes before the first '/', '?' or '#'.
USER_INFO = r"^[^/?#]*@"
# The host: everything before the first '/', '?', '#' or ':'.
HOST = r"^([^/?#:]*)"
IPV4 = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"


def url_host(url: Column) -> Column:
    """Lower-cased host of a link; '' when none, NULL for a NULL link."""
    u = F.lower(url)
    u = F.regexp_replace(u, SCHEME, "")
    u = F.regexp_replace(u, USER_INFO, "")
    return F.regexp_extract(u, HOST, 1)


def is_whole_host(host: Column) -> Column:
    """Hosts that are their own domain: IPv4 addresses and one-label names."""
    return host.rlike(IPV4) | (F.instr(host, ".") == 0)


def first_url(urls: Column) -> Column:
    """First element of a link list; NULL when the list is empty or NULL."""
    return F.get(urls, 0)
