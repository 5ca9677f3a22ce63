"""The cleaning profiles and their stored-layer jobs.

* ``standard``: bronze -> silver -> gold on 32-bit measures with approximate
  clipping; published with the vendor-enriched bronze.
* ``strict``: double-precision bronze and silver with exact clipping, the
  surcharge-era rule and checks before storing; daily gold.
* ``explore``: exploration cleaning with per-minute speed and exact clipping
  of distance and fare, and the complete-rows notebook variant.
"""
