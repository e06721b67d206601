SELECT * FROM stored_panel QUALIFY year = max(year) OVER ()
