"""Network address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ipv4_to_long(ip: Column) -> Column:
    """A dotted IPv4 address as an unsigned 32-bit number; null unless four parts 0 to 255."""
    parts = F.split(ip, r"\.", -1)
    ok = ip.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    octet = [F.get(parts, i).cast("long") for i in range(4)]
    in_range = octet[0] <= 255
    for o in octet[1:]:
        in_range = in_range & (o <= 255)
    value = (octet[0] * 16777216 + octet[1] * 65536 + octet[2] * 256 + octet[3])
    return F.when(ok & in_range, value)
