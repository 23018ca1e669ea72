"""Hand-written client and transaction CSV exports in which each row exercises a rule. All personal data is synthetic."""

from __future__ import annotations

from pathlib import Path

CLIENTS = """\
client_id,nom,prenom,date_naissance,genre,email,telephone,ville,segment
1," martin ",jean-PIERRE,1980-05-17,M," JP@Example.COM "," 0100000001 ",saint-étienne,Premium
2,d'ARC,élodie,2001-01-02,Female,elodie@,0100000002,lyon,Etudiant
3,Petit,Anne,,F,anne@example,0100000003,Lille,Particulier
4,Petit,Anne,,Feminin,anne@example.org,0100000004,Rennes,Particulier
5,Roux,Camille,1991-01-01,m,@.,0100000005,Paris," Premium "
6,Blanc,Alex,17/05/1980," F",,,,Professionnel
7,Noir,Sam,1970-06-15,,sam@example.net,0100000007,Nantes,Particulier
10,DURAND," luc",1955-03-01,Homme,luc@example.com,0100000010,Nice,Premium
9,Durand,Luc,1955-03-01,H,,0100000009,Nice,Senior
,Sans,Id,1990-01-01,Male,x@example.com,0100000000,Paris,Senior
"""

TRANSACTIONS = """\
transaction_id,client_id,nom_agence,ville_agence,region_agence,date_transaction,type_transaction,montant,canal,\
statut,frais
1,1,Agence A,Paris,Nord,2024-01-01,Virement,100.00,Mobile,Effectuee,1.50
2,1," Agence A ",Paris,Nord,2024-01-06,Retrait,-50.25,GAB,Echouee,
3,2,Agence B,Lyon,Sud,2024-02-29,Depot,150.25,Guichet,Effectuee,0.5
4,9,Agence C,Nice,Sud,2025-12-31,Virement,10.005,Mobile,En cours,2.00
5,10,Agence C,Nice,Sud,2024-03-01,Virement,999.00,Mobile,Effectuee,1.00
6,9001,Agence A,Paris,Nord,2024-03-02,Depot,5.00,GAB,Effectuee,0
7,1,Agence A,Paris,Nord,2025-13-45,Depot,6.00,GAB,Effectuee,0
8,3,Agence B,Lyon,Sud,2024-05-05,Depot,,GAB,Effectuee,0
9,3,Agence D,Lille,Nord,2023-12-31,Depot,7.00,GAB,Effectuee,0
10,005,Agence C,Nice,Sud,2024-07-07,Paiement carte,-0.40,En ligne,Effectuee,0
11,,Agence A,Paris,Nord,2024-08-01,Depot,8.00,GAB,Effectuee,0
12,6,Agence C,Nice,Sud,2025-04-01,Prelevement,20.00,En ligne,Echouee,0.10
13,7,Agence C,Nice,Sud,2024-1-5,Virement,9.00,Mobile,Effectuee,0
14,7,Agence C,Nice,Sud,2025-04-02,Virement,30.00,Mobile,Effectuee,3.00
"""


def write_exports(
    output_dir: Path, clients: str = CLIENTS, transactions: str = TRANSACTIONS
) -> tuple[str, str]:
    """Write the client and transaction CSV files and return their paths."""
    paths = output_dir / "clients.csv", output_dir / "transactions.csv"
    for path, text in zip(paths, (clients, transactions)):
        path.write_text(text, encoding="utf-8")
    return str(paths[0]), str(paths[1])
