"""Reading the export, landing daily shards and writing file exports."""
