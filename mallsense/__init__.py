"""mallsense: footfall and audience analytics for shopping malls on PySpark.

The library turns mobile-network records (cell connections, app traffic, call
counters and subscriber files) into mall visits, per-user portraits and
look-alike audiences. Every step is a DataFrame function; ``mallsense.plans``
chains them into jobs that read an input folder and write partitioned tables.
"""

from mallsense.config import DEFAULT, Config

__all__ = ["Config", "DEFAULT"]
