"""Viewmere: a PySpark data lake and analytics library for subscription video services.

``functions`` contains column expressions, ``operators`` the DataFrame transformations built from them, and
``sources`` the readers and writers. Jobs are defined in ``plans``, ``streaming`` and ``models``.
"""

__version__ = "0.1.0"
