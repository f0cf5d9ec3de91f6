"""Reading, cleaning, snapshotting and exporting the shop tables."""
