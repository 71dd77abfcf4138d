"""Jobs of the daily pipeline and the catalog of named reports over a lake."""
