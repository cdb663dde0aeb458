"""Dotted IPv4 text to its 32-bit number, as a 64-bit column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated groups of one to three ASCII digits, nothing else.
DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_to_long(ip: Column) -> Column:
    """Number ``a*2^24 + b*2^16 + c*2^8 + d`` of a dotted address, else null.

    Leading zeros are decimal (``010.0.0.1`` is 167772161).  Text with any
    part above 255, fewer or more parts, a port, white space or IPv6 gives
    null.
    """
    parts = F.split(ip, r"\.", 4)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16) + F.shiftleft(octets[2], 8) + octets[3]
    return F.when(ip.rlike(DOTTED_QUAD) & in_range, number)
