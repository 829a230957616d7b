from cardsift.cli import main

main()
