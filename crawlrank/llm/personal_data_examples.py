"""Sentences with personal data marked as ``{kind:text}``, from which the span model learns.

All people, addresses and numbers are made up; the card numbers are test numbers that no bank issues.
"""

EXAMPLES = """
Write to {email:anna.berg@post.example.org} before Friday.
Questions? {email:info@shop.example.com}, we answer within a day.
You can reach me at {email:j.doe (at) mail.example.com} most evenings.
Mail {email:support (at) example.net} if the download fails.
Contact: {email:maria[at]example.org}
Send the form to {email:office@example} or bring it along.
Schreiben Sie an {email:kontakt@verein.example.de}.
Meine Adresse ist {email:peter.klein (at) web.example} seit Mai.
Escribe a {email:ventas@tienda.example.es} para saber el precio.
Envoyez votre lettre à {email:bonjour@maison.example.fr}, merci.
Call {phone:+1 (212) 555-0142} or come by.
Our number is {phone:(212) 555-0187}, ask for Tom.
Phone: {phone:555-0199}
Call us on {phone:020 7946 0321} after nine.
Tel. {phone:212-555-0166}, fax {phone:212-555-0167}.
My new mobile number is {phone:07700 900123} from now on.
Text {phone:+44 7700 900456} to stop these messages.
Dial {phone:1-800-555-0111} and press 2.
Ruf mich unter {phone:030 23125 014} an.
Telefon: {phone:0171 39200 55}
Tel.: {phone:+49 (30) 23125-277}, montags bis freitags.
Mi teléfono es {phone:612 345 678}, llama por la tarde.
Llame al {phone:+34 912 345 678} para pedir cita.
Appelez le {phone:01 99 00 12 34} avant midi.
Mon numéro est {phone:06 39 98 12 34}.
the shop of {phone:+1 (646) 555-0121} is open all day
and then {phone:+1 (305) 555-0175} {card:4111111111111111} was written below
it says {card:5555555555554444} {phone:+1 (415) 555-0133} on the back
old note {email:lena@example.org} {phone:+1 (503) 555-0118} in the margin
Paid with {card:4111 1111 1111 1111} on Monday.
Card number {card:5500-0000-0000-0004}, expires 04/27.
the list had {card:4012888888881881} near the top
Charge {card:378282246310005} for the second room.
First {card:4242424242424242} {card:5105105105105100} then nothing more.
Meine Karte {card:4000 0566 5566 5556} ist gesperrt.
Número de tarjeta: {card:6011111111111117}
Carte {card:3530111333300000} refusée deux fois.
Login from {ip:192.0.2.17} failed.
The server {ip:198.51.100.4} answers slowly, {ip:203.0.113.9} does not answer.
we saw {ip:203.0.113.77} in the log again
blocked {ip:192.0.2.200} {ip:192.0.2.201} for an hour
Der Rechner {ip:198.51.100.23} ist aus.
Conexión desde {ip:203.0.113.140} rechazada.
Connexion depuis {ip:192.0.2.66} à minuit.
Please call {phone:(646) 555-0158} after lunch.
Our office: {phone:(305) 555-0190}.
or call {phone:555-0123} and ask for the manager
Home {phone:555-0171}, work {phone:555-0172}
Fax: {phone:415-555-0136}
Ring {phone:020 7946 0958} for a table.
Her mobile is {phone:07700 900789}, she said.
my number {phone:07700 900321} is new
Tel. {phone:030 23125 088}
Handy: {phone:0171 39200 91}, abends
Rufen Sie {phone:0171 39200 17} an.
Móvil: {phone:612 987 654}
Mi número es {phone:612 111 222} desde ayer.
Tél. {phone:01 99 00 56 78}
Appelez-moi au {phone:06 39 98 45 67} demain.
Fragen an {email:hilfe (at) verein.example}
Write to {email:tom (at) example.com} today.
Mail: {email:eva[at]example.net}
Ask {email:paul[at]post.example.org} about it.
Visa {card:4111 1111 1111 1111}, valid until May
the card {card:4242 4242 4242 4242} was stolen
Pay with {card:5105-1051-0510-5100} please.
from {phone:+1 (718) 555-0144} to {phone:+1 (917) 555-0155} without end
und {phone:+49 (89) 99998-123} {ip:203.0.113.50} am Rand
The meeting at the town hall begins at 10.30 on Friday.
In 1998 the river rose by 12.5 metres and 340 houses stood in water.
Version 2.11.4 fixes 37 bugs; version 3.0 needs 16 GB.
The order 4829104738291047 left the store on 2024-05-06.
Serial 9920183746509182 is engraved below the handle.
token = "9dd3c80004c73dc9e548fee51b23b5aa"
key: 00ab34cd9912ef5567 and nothing else
Population: 1 204 556 in 2011, 1 310 220 in 2021.
Chapter 3.2.1 shows how 4.5 becomes 5.
She was born on 12 05 1987 in a small town.
The final score was 21-17, 19-21, 21-15.
Add 200 g flour, 3 eggs and 0.5 l milk.
ISBN 978-3-16-148410-0, 320 pages, paperback.
The flight leaves at 07:45 from gate 12 and lands at 11:20.
At last we met at the station, at the dot of noon.
He lives at number 14 and works at number 220.
Look at the picture (at the left) and compare.
Total: 1,250.00 plus 19% makes 1,487.50
| 12 | 455 | 1093 | 22 | 4 |
| alpha | 17.5 | 2020 | yes |
x = a1 + b2 * (c3 - 4)
See sections 12, 14 and 15-17 for details.
Call it what you want, it was a good year.
The card was lying on the table when the phone rang.
A number of people write a mail every day.
Im Jahr 1871 hatte der Ort 2345 Einwohner und 3 Kirchen.
Der Zug fährt um 8.15 Uhr von Gleis 7.
Rufen Sie nicht alle zugleich, sagte er.
Das Paket 004829104738 liegt seit dem 3.4. bereit.
La casa tiene 120 metros y cuesta 345.000 euros.
En 2015 llegaron 12 300 personas al puerto.
Llame a la puerta y espere un momento.
Le train de 18 h 40 part de la voie 3.
Elle a payé 24,90 euros pour 3 livres en 2019.
Appelez les enfants, le repas est prêt.
this is a sentence of the usual kind, without anything to hide.
She said: wait, look, and then decide!
eine ganz normale Zeile ohne jede Zahl
una frase común, sin nada que ocultar.
une phrase ordinaire, rien de plus.
Nothing. At all.
A longer passage of plain words that goes on for a while, at home or at work, and says nothing about anyone in particular; it is here so that such words stay what they are.
Ein längerer Absatz aus gewöhnlichen Wörtern, der eine Weile weitergeht und über niemanden etwas sagt, weder am Anfang noch in der Mitte noch am Ende.
Un párrafo más largo de palabras corrientes, que sigue durante un rato y no dice nada de nadie, ni al principio ni al final.
Un passage plus long de mots ordinaires, qui continue un moment et ne dit rien de personne, ni au début ni à la fin.
""".strip().split("\n")
