"""DataFrame operators over readings, stations and stop links."""
