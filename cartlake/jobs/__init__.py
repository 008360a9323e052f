"""Batch jobs that write to the lakehouse. Each can be interrupted at any point and safely rerun."""
