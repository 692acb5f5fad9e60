SELECT * FROM activities WHERE event_name = 'login'
