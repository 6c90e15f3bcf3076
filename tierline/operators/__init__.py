"""The platform's business rules as DataFrame transformations.

They do not reference storage paths or a warehouse. ``tierline.plans`` and ``tierline.streaming``
connect them to stored tables.
"""
