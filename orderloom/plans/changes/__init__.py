"""Incremental updates to warehouse tables between full refreshes.

Each job first loads any table missing from the warehouse. It then rewrites only the files affected
by its changes and commits once, so it can be interrupted at any point and safely rerun.
"""
