-- The four result fields of every changelog version.
SELECT link, vcount, vspeed, time FROM link_stats_log
