"""tessera: reusable PySpark DataFrame operators and ready-made analytics jobs.

Every operator is a plain function over ``DataFrame`` or ``Column`` objects that
declares a logical plan and lets Catalyst choose the physical strategy.  Nothing
in the library collects data to the driver except small metadata (file names,
table names, a handful of scalar bounds).
"""

__version__ = "0.1.0"
