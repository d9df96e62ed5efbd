"""Log positions and protocol times as ``Column`` expressions.

All of these stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Microseconds between 1970-01-01 and 2000-01-01 (the Postgres epoch).
PG_EPOCH_OFFSET_MICROS = 946_684_800_000_000

_LOW32 = 0xFFFFFFFF


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binlog_file_number(log_file) -> Column:
    """The integer after the last '.' of a binlog file name."""
    return F.substring_index(_col(log_file), ".", -1).cast("long")


def binlog_position(log_file, log_pos) -> Column:
    """Pack a binlog file number and offset into one sortable long.

    ``binlog.000002`` at offset 100 gives ``2 * 2**32 + 100 = 8589934692``.
    The order of the packed value equals (file number, offset) order for
    offsets below 2**32, which binlog files never exceed.
    """
    return F.shiftleft(binlog_file_number(log_file), 32).bitwiseOR(
        _col(log_pos).cast("long"))


def lsn_to_text(lsn) -> Column:
    """Integer LSN to Postgres ``HI/LO`` text: ``4294967551`` -> ``1/000000FF``."""
    c = _col(lsn).cast("long")
    return F.format_string("%X/%08X", F.shiftrightunsigned(c, 32),
                           c.bitwiseAND(F.lit(_LOW32)))


def lsn_from_text(text) -> Column:
    """``HI/LO`` text back to the integer LSN."""
    t = _col(text)
    hi = F.conv(F.substring_index(t, "/", 1), 16, 10).cast("long")
    lo = F.conv(F.substring_index(t, "/", -1), 16, 10).cast("long")
    return F.shiftleft(hi, 32).bitwiseOR(lo)


def pg_epoch_to_timestamp(micros) -> Column:
    """Microseconds since 2000-01-01 UTC to a ``timestamp`` instant."""
    return F.timestamp_micros(_col(micros) + F.lit(PG_EPOCH_OFFSET_MICROS))
