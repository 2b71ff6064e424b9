"""Generic DataFrame operators for event tables, independent of the click schema."""
