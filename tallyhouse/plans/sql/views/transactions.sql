SELECT *, if(event_name = 'deposit', amount, -amount) AS signed_amount FROM activities WHERE event_name <> 'login'
