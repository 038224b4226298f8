"""Query plans over medal records, with reference SQL for each in the ``*_sql`` modules."""
